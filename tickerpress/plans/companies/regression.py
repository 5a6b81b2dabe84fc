"""Per-company OLS regression of high-to-high returns on selected features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import load_concurrently
from tickerpress.functions.formats import format_fit_label
from tickerpress.models.least_squares import ols_fit, predict_linear
from tickerpress.operators.bars import block_bars
from tickerpress.operators.joins import Lookup
from tickerpress.operators.panels import (
    GRID_KEY,
    bar_high_returns,
    high_return_panel,
    build_returns_lookup,
)
from tickerpress.plans.companies.panels import load_high_returns
from tickerpress.plans.markets.bars import load_company_bars
from tickerpress.plans.news.embeddings import load_block_sequence
from tickerpress.plans.news.triggers import CHOSEN_FEATURES
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import tracked_companies

# The selected embedding features, plus the block number as a time trend.
BLOCK_FEATURES = (*CHOSEN_FEATURES, "block_no")


def _load_bar_returns(spark: SparkSession, data_dir: str) -> Lookup:
    highs = bar_high_returns(block_bars(load_company_bars(spark, data_dir)))
    return build_returns_lookup(highs, "block_start", "bar_high_return")


def load_high_return_rows(
    spark: SparkSession, data_dir: str, features: Sequence[str], grain: str
) -> DataFrame:
    """Load the panel rows that have a high-to-high return (``actual``), along with the given features.

    With ``grain="bar"``, the return is relative to the company's previous bar. With ``"row"``, it is relative to the
    previous panel row, so it is 0 for all but the first article in a block.
    """
    if grain == "bar":
        sequence, returns = load_concurrently(
            spark, data_dir, load_block_sequence, _load_bar_returns
        )
        df = returns.join_to(sequence.with_features(features))
    elif grain == "row":
        sequence, highs = load_concurrently(
            spark, data_dir, load_block_sequence, load_high_returns
        )
        panel = high_return_panel(
            sequence.rows, highs, tracked_companies(spark, data_dir)
        )
        returns = panel.withColumnRenamed("row_high_return", "actual").dropna(
            subset="actual"
        )
        df = returns.join(sequence.with_features(features), list(GRID_KEY))
    else:
        raise ValueError(f"grain must be 'bar' or 'row', not {grain!r}.")
    return df.select("symbol", *GRID_KEY, "actual", *features)


def _labelled_predictions(
    df: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    predictions = predict_linear(df, models, ["symbol"], features).drop(*features)
    return predictions.withColumn(
        "company_label", format_fit_label("symbol", "r_squared")
    )


def write_regression_results(
    outputs: Outputs, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit and return one OLS model per company, writing the models, predictions and R-squared summary."""
    df = materialize(df)
    models = materialize(ols_fit(df, ["symbol"], features, "actual"))
    return outputs.with_details(
        "return_regression_study",
        models,
        predictions=_labelled_predictions(df, models, features),
        r_squared=models.select(
            "symbol", "r_squared", F.lit("in-sample").alias("measured_on")
        ),
    )


def return_regression_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = BLOCK_FEATURES,
    grain: str = "bar",
) -> DataFrame:
    """Regress each company's high-to-high return on the selected features and report the in-sample fit.

    Tests whether a few features alone explain returns. One row per company; rows with missing features are excluded.
    """
    df = load_high_return_rows(spark, data_dir, features, grain)
    return write_regression_results(Outputs(spark, output_dir, data_dir), df, features)


def row_return_regression(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BLOCK_FEATURES
) -> DataFrame:
    """Fit the same regression to row-to-row returns to measure the effect of repeated bars within a block."""
    return ols_fit(
        load_high_return_rows(spark, data_dir, features, "row"),
        ["symbol"],
        features,
        "actual",
    )


def regression_predictions(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BLOCK_FEATURES
) -> DataFrame:
    """Return each company's actual and fitted high-to-high returns, labelled with R-squared.

    Provides the data for an actual vs. predicted chart. Rows with missing features have no prediction.
    """
    df = materialize(load_high_return_rows(spark, data_dir, features, "bar"))
    return _labelled_predictions(
        df, ols_fit(df, ["symbol"], features, "actual"), features
    )
