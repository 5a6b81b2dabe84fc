"""Per-company price direction classification from embedding features, using boosted trees with early stopping."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import load_concurrently
from tickerpress.functions.numbers import binarize
from tickerpress.models.boosting import fit_boosted, mean_importance
from tickerpress.models.trees import BoostingSettings
from tickerpress.operators import metrics
from tickerpress.operators.features import NewsSequence
from tickerpress.operators.joins import Lookup
from tickerpress.operators.panels import GRID_KEY
from tickerpress.operators.splits import (
    SEED,
    TEST,
    VALIDATION,
    group_sizes,
    filter_by_group_size,
    three_way_split,
)
from tickerpress.operators.symbols import Symbols
from tickerpress.plans.companies.panels import MIN_BOOSTING_ROWS
from tickerpress.plans.companies.regression import BLOCK_FEATURES, load_high_return_rows
from tickerpress.plans.markets.bars import load_minute_returns
from tickerpress.plans.news.embeddings import load_minute_sequence
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import tracked_companies

# Default embedding features for the minute study.
MINUTE_FEATURES = ("emb_27", "emb_60", "emb_59", "emb_58", "emb_29_lag5")

COMPANY_BOOSTING = BoostingSettings(rounds=100, depth=4, rate=0.1, patience=10)


class DirectionStudy:
    """Trains and evaluates one classifier per company on a random 70/30 train/test split.

    ``rows`` must contain ``symbol``, the ``key`` and ``features`` columns, and the return ``actual``. Early stopping
    uses 20% of the training rows. ``validate_on="test"`` uses the test set instead, which inflates the test metrics.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        features: Sequence[str],
        validate_on: str = VALIDATION,
        seed: int = SEED,
    ):
        if validate_on not in (VALIDATION, TEST):
            raise ValueError(
                f"validate_on must be {VALIDATION!r} or {TEST!r}, not {validate_on!r}."
            )
        labelled = rows.select(
            "symbol", *key, binarize("actual").alias("direction"), *features
        )
        validation_share = 0.2 if validate_on == VALIDATION else 0.0
        self._split = three_way_split(
            labelled, ["symbol"], key, validation_share=validation_share, seed=seed
        )
        self._rows = filter_by_group_size(
            self._split, "symbol", MIN_BOOSTING_ROWS, counted="n_rows"
        ).drop("n_rows")
        self.models = fit_boosted(
            self._rows, features, "direction", COMPANY_BOOSTING, validate_on=validate_on
        )

    def predictions(self) -> DataFrame:
        """Return every row with its split label and prediction."""
        return self.models.predict(self._rows)

    @cached_property
    def _score_steps(self) -> DataFrame:
        test_predictions = self.models.predict(
            self._rows.where(F.col("row_use") == TEST)
        )
        return metrics.counts_by_threshold(
            test_predictions, ["symbol"], "direction", "up_probability"
        )

    def _confusion(self) -> DataFrame:
        return metrics.confusion_at_cutoff(self._score_steps, ["symbol"])

    def roc_curve(self) -> DataFrame:
        """Return each company's ROC curve on its test set."""
        return metrics.roc_curve(self._score_steps, ["symbol"])

    def pooled_confusion(self) -> DataFrame:
        """Return the test set confusion matrix, pooled across companies."""
        return metrics.pooled_confusion(self._confusion())

    def results(self) -> DataFrame:
        """Return each company's row counts, best boosting round, and test set confusion counts, accuracy and AUC."""
        is_test = F.col("row_use") == TEST
        row_counts = self._rows.groupBy("symbol").agg(
            F.count("*").alias("n_rows"),
            F.sum("direction").alias("n_up"),
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
        )
        auc_scores = metrics.roc_auc(self._score_steps, ["symbol"]).select(
            "symbol", F.round("auc", 3).alias("auc")
        )
        return (
            row_counts.join(self.models.best_rounds(), "symbol")
            .join(self._confusion(), "symbol")
            .withColumn(
                "accuracy", F.round((F.col("tp") + F.col("tn")) / F.col("n_test"), 3)
            )
            .join(auc_scores, "symbol")
        )

    def skipped(self, companies: Symbols) -> DataFrame:
        """Return the ``companies`` that have too few rows to train a model."""
        return group_sizes(self._split, "symbol", companies.table).where(
            F.col("n_rows") < MIN_BOOSTING_ROWS
        )

    def deliver(self, outputs: Outputs, name: str, companies: Symbols) -> DataFrame:
        """Write the results, skipped companies, feature importances, ROC curves and pooled confusion matrix."""
        return outputs.with_details(
            name,
            self.results(),
            skipped=self.skipped(companies),
            importance=self.models.importance(),
            roc_curves=self.roc_curve(),
            pooled_confusion=self.pooled_confusion(),
        )


def build_minute_direction_study(
    sequence: NewsSequence, returns: Lookup, features: Sequence[str]
) -> DirectionStudy:
    """Build the same-minute direction study from the minute news sequence and the companies' known returns."""
    return DirectionStudy(
        returns.join_to(sequence.with_features(features)), ["scrape_id"], features
    )


def _block_study(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    grain: str = "bar",
    validate_on: str = VALIDATION,
) -> DirectionStudy:
    return DirectionStudy(
        load_high_return_rows(spark, data_dir, features, grain),
        GRID_KEY,
        features,
        validate_on,
    )


def _minute_study(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DirectionStudy:
    return build_minute_direction_study(
        *load_concurrently(spark, data_dir, load_minute_sequence, load_minute_returns),
        features,
    )


def direction_study_4h(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = BLOCK_FEATURES,
    grain: str = "bar",
    validate_on: str = VALIDATION,
) -> DataFrame:
    """Classify each company's 4-hour high-to-high moves as up or down, and evaluate the model on held-out rows.

    Returns one row per company with at least 30 rows. Also writes detail tables for skipped companies, feature
    importances, ROC curves and the pooled confusion matrix. See :func:`load_high_return_rows` for ``grain`` and
    :class:`DirectionStudy` for ``validate_on``.
    """
    study = _block_study(spark, data_dir, features, grain, validate_on)
    return study.deliver(
        Outputs(spark, output_dir, data_dir),
        "direction_study_4h",
        tracked_companies(spark, data_dir),
    )


def direction_study_minute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = MINUTE_FEATURES,
) -> DataFrame:
    """Classify each company's move in an article's publication minute as up or down, and evaluate on held-out rows.

    Returns one row per company with at least 30 rows, and writes the same detail tables as the 4-hour study.
    """
    study = _minute_study(spark, data_dir, features)
    companies = tracked_companies(spark, data_dir)
    return study.deliver(
        Outputs(spark, output_dir, data_dir), "direction_study_minute", companies
    )


def direction_predictions_4h(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BLOCK_FEATURES
) -> DataFrame:
    """Score every labelled 4-hour row with its company's model, and include its split (fit, validation or test).

    Use this to audit the study's metrics at row level.
    """
    return _block_study(spark, data_dir, features).predictions()


def direction_stopping_curve(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BLOCK_FEATURES
) -> DataFrame:
    """Return the error rates per boosting round and the early stopping point of each company's 4-hour model.

    Training error that falls while validation error does not indicates overfitting.
    """
    return _block_study(spark, data_dir, features).models.stopping_curve()


def direction_roc_curve_4h(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BLOCK_FEATURES
) -> DataFrame:
    """Compute the ROC curve of each company's 4-hour model on its test set.

    The curve shows the trade-off between true and false positive rates that the study's AUC summarizes.
    """
    return _block_study(spark, data_dir, features).roc_curve()


def direction_feature_importance(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MINUTE_FEATURES
) -> DataFrame:
    """Rank the features of each company's minute model by their share of gain, with their cover and frequency.

    This shows which features a model relies on. Returns one row per company and feature used in a tree split.
    """
    return _minute_study(spark, data_dir, features).models.importance()


def direction_mean_importance(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MINUTE_FEATURES
) -> DataFrame:
    """Average each feature's gain over the companies whose minute model uses it.

    This distinguishes broadly important features from company-specific ones.
    """
    return mean_importance(direction_feature_importance(spark, data_dir, features))


def direction_pooled_confusion(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MINUTE_FEATURES
) -> DataFrame:
    """Pool the test predictions of all companies' minute models into one confusion matrix.

    This shows whether the models are biased toward one direction.
    """
    return _minute_study(spark, data_dir, features).pooled_confusion()
