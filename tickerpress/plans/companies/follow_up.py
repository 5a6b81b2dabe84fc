"""Follow-up regression and classification on the top LASSO features or a user-supplied feature list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import run_concurrently
from tickerpress.functions.vectors import (
    EMBEDDING_WIDTH,
    EmbeddingFeature,
    feature_names,
    names_array_literal,
)
from tickerpress.models.least_squares import ols_fit
from tickerpress.operators.bars import block_bars
from tickerpress.operators.panels import (
    GRID_KEY,
    bar_high_returns,
    build_returns_lookup,
)
from tickerpress.plans.companies.direction import DirectionStudy
from tickerpress.plans.companies.selection import write_lasso_results, fit_block_lasso
from tickerpress.plans.markets.bars import load_bars
from tickerpress.plans.news.embeddings import BLOCK_LAGS, load_block_sequence
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import tracked_companies

_NAME = "selected_feature_study"
_TREND = "block_no"


def most_common_top_features(
    summary: DataFrame, names: Sequence[str], k: int = 5
) -> list[str]:
    """Return the ``k`` most common ``top_feature`` values across companies, breaking ties by order in ``names``."""
    feature_counts = summary.dropna(subset="top_feature").groupBy("top_feature").count()
    ranked = feature_counts.orderBy(
        F.desc("count"),
        F.array_position(names_array_literal(names), F.col("top_feature")),
    )
    return [row.top_feature for row in ranked.take(k)]


def _embedding_features(features: Sequence[str], width: int) -> list[str]:
    """Deduplicate the feature names and drop the trend feature. Raise if any other is not an embedding dimension."""
    if isinstance(features, str):
        raise ValueError(f'Give the features as a list, such as ["{features}"].')
    names = [name for name in dict.fromkeys(features) if name != _TREND]
    if unknown := [
        name for name in names if EmbeddingFeature.parse(name).dimension > width
    ]:
        raise ValueError(
            f"{unknown[0]!r} is not an embedding feature: there are only {width} dimensions."
        )
    return names


def _join_model_results(
    df: DataFrame, regression: DataFrame, direction: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Left join the regression and classifier results onto the row counts of each company in ``df``."""
    row_counts = df.groupBy("symbol").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("actual") > 0).alias("n_up")
    )
    return (
        row_counts.join(
            regression.withColumnRenamed("n_rows", "n_complete"), "symbol", "left"
        )
        .join(
            direction.select("symbol", "n_test", "best_round", "accuracy", "auc"),
            "symbol",
            "left",
        )
        .select(
            "symbol",
            names_array_literal(features).alias("features"),
            "n_rows",
            "n_up",
            F.coalesce("n_complete", F.lit(0)).alias("n_complete"),
            "intercept",
            F.array(*(f"coef_{name}" for name in features)).alias("coefficients"),
            "r_squared",
            "n_test",
            "best_round",
            "accuracy",
            "auc",
        )
        .withColumn(
            "coefficients", F.when(F.col("n_complete") > 0, F.col("coefficients"))
        )
    )


def selected_feature_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Fit a regression and a boosted classifier per company on the top LASSO features or the given ``features``.

    Defaults to the five features that rank first for the most companies in the 4-hour LASSO; the block number is always
    appended. The default selection uses all rows, including the classifier's test set, and this leakage inflates its
    metrics. The written results record this in ``features_chosen``.

    Returns one row per company with a high-to-high return. Regression columns are null for companies with no complete
    rows. Classifier columns are null for companies with fewer than 30 rows, which are reported as skipped.
    """
    requested = None if features is None else _embedding_features(features, width)
    outputs = Outputs(spark, output_dir, data_dir)
    companies = tracked_companies(spark, data_dir)
    sequence, bars = run_concurrently(
        spark,
        lambda: load_block_sequence(spark, data_dir),
        lambda: materialize(block_bars(load_bars(spark, data_dir, companies))),
    )
    lasso_fit, high_returns = run_concurrently(
        spark,
        lambda: fit_block_lasso(
            sequence, build_returns_lookup(bars, "block_start"), width
        ),
        lambda: build_returns_lookup(
            bar_high_returns(bars), "block_start", "bar_high_return"
        ),
    )
    summary = write_lasso_results(outputs, f"{_NAME}_lasso", lasso_fit)
    selected = [
        *(
            most_common_top_features(summary, feature_names(width, BLOCK_LAGS))
            if requested is None
            else requested
        ),
        _TREND,
    ]
    provenance = F.lit("on all rows" if requested is None else "by the caller").alias(
        "features_chosen"
    )

    model_input = high_returns.join_to(sequence.with_features(selected))
    model_input = materialize(
        model_input.select("symbol", *GRID_KEY, "actual", *selected)
    )
    study = DirectionStudy(model_input, GRID_KEY, selected)
    indices = spark.range(1, len(selected) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("feature_no")
    )
    details = outputs.details(
        _NAME,
        features=indices.select(
            "*",
            F.try_element_at(names_array_literal(selected), "feature_no").alias(
                "feature"
            ),
            provenance,
        ),
        regression=ols_fit(model_input, ["symbol"], selected, "actual").select(
            "*", provenance
        ),
        direction=study.results().select("*", provenance),
        skipped=study.skipped(companies),
    )
    return outputs.table(
        _NAME,
        _join_model_results(
            model_input, details["regression"], details["direction"], selected
        ),
    )
