"""Boosted trees that classify each fund's daily direction from its price and news features.

The features include the same day's close, so scores measure explanatory power, not forecasting ability.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.models.boosting import fit_boosted
from tickerpress.models.trees import BoostingSettings
from tickerpress.operators import metrics
from tickerpress.operators.reshape import select_features
from tickerpress.operators.splits import FIT, group_sizes
from tickerpress.plans.funds.daily import (
    MIN_FUND_DAYS,
    NON_FEATURE_COLUMNS,
    fund_daily_features,
    fund_scaled_features,
    split_and_scale,
)
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table

FUND_BOOSTING = BoostingSettings(rounds=50, depth=3, rate=0.1)

_REPORTED_METRICS = (
    *metrics.CONFUSION_CELLS,
    "accuracy",
    "precision_up",
    "recall_up",
    "f1_up",
    "auc",
    "rmse",
    "r2",
    "p_value",
)


def predict_test_days(
    scaled_df: DataFrame, settings: BoostingSettings = FUND_BOOSTING
) -> DataFrame:
    """Fit each fund's model on its training set and score its test set."""
    features = select_features(scaled_df, exclude=NON_FEATURE_COLUMNS)
    df = materialize(scaled_df)
    models = fit_boosted(
        df.where("is_train").withColumn("row_use", F.lit(FIT)),
        features,
        "direction",
        settings,
    )
    return models.predict(df.where(~F.col("is_train")).drop("is_train"))


def _score_steps(predictions: DataFrame) -> DataFrame:
    return metrics.counts_by_threshold(
        predictions, ["symbol"], "direction", "up_probability", short_groups=True
    )


def fund_direction_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one boosted model per fund on its training days and predict the probability of an up move on each test day.

    Training is deterministic and uses no data from the test days or other funds.
    """
    return predict_test_days(fund_scaled_features(spark, data_dir))


def fund_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of each fund's model on its test set.

    Shows the trade-off between true and false positive rates that the study's AUC summarizes.
    """
    return metrics.roc_curve(
        _score_steps(fund_direction_predictions(spark, data_dir)), ["symbol"]
    )


def fund_direction_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and evaluate each fund's model, writing its metrics, ROC points and the list of skipped funds.

    Returns one row per fund with at least five days with news. All metrics are computed on the test set and unrounded.
    """
    features_df = materialize(fund_daily_features(spark, data_dir))
    threshold_counts = materialize(
        _score_steps(predict_test_days(split_and_scale(features_df)))
    )
    scores = metrics.classification_metrics(
        metrics.confusion_at_cutoff(threshold_counts, ["symbol"])
    )
    results = (
        scores.join(metrics.roc_auc(threshold_counts, ["symbol"]), "symbol")
        .join(group_sizes(features_df, "symbol"), "symbol")
        .select(
            "symbol",
            (F.col("n_rows") - F.col("n_cases")).alias("n_train"),
            F.col("n_cases").alias("n_test"),
            F.col("n_up").alias("n_test_up"),
            *_REPORTED_METRICS,
        )
    )
    fund_counts = group_sizes(
        features_df, "symbol", listed=load_table(spark, data_dir, "fund_bars")
    )
    return Outputs(spark, output_dir, data_dir).with_details(
        "fund_direction_study",
        results,
        roc_curves=metrics.roc_curve(threshold_counts, ["symbol"]),
        skipped=fund_counts.where(F.col("n_rows") < MIN_FUND_DAYS),
    )
