"""Daily fund bars, news sentiment and the features derived from both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.formats import format_p_value
from tickerpress.functions.numbers import binarize
from tickerpress.operators.asof import asof_join_daily
from tickerpress.operators.bars import daily_bars
from tickerpress.operators.features import daily_features
from tickerpress.operators.metrics import classification_metrics, confusion_counts
from tickerpress.operators.reshape import select_features
from tickerpress.operators.scaling import robust_scale
from tickerpress.operators.splits import filter_by_group_size, time_split
from tickerpress.plans.news.sentiment import daily_sentiment
from tickerpress.sources.tables import load_table

MIN_FUND_DAYS = 5

NON_FEATURE_COLUMNS = ("symbol", "trade_date", "is_train", "direction")


def fund_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fund's price records into daily bars with the close-to-close return and its direction.

    Records within a day are taken in file order. The direction is the label for the fund study.
    """
    return daily_bars(load_table(spark, data_dir, "fund_bars"))


def fund_sentiment_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each fund's daily bars to sentiment from the same or previous date, dropping unmatched days.

    Future news is never used. Returns are computed before the join, so a return may be relative to a dropped day.
    """
    bars = fund_daily_bars(spark, data_dir)
    sentiment = daily_sentiment(spark, data_dir)
    return asof_join_daily(bars, sentiment, "trade_date", "news_date")


def fund_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 17 price and sentiment features and the direction label for each fund's trading days with news.

    These are the inputs to the fund models. Values are never null and never depend on a later day or another fund.
    """
    return daily_features(fund_sentiment_asof(spark, data_dir))


def split_and_scale(df: DataFrame) -> DataFrame:
    """Split daily features chronologically and scale with training-set statistics, dropping funds with too few days."""
    features = select_features(df, exclude=NON_FEATURE_COLUMNS)
    split = filter_by_group_size(
        time_split(df, ["symbol"], "trade_date"),
        "symbol",
        MIN_FUND_DAYS,
        counted="n_rows",
    )
    return robust_scale(split, ["symbol"], features).select(
        *NON_FEATURE_COLUMNS, *features
    )


def fund_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fund's days 70/30 chronologically and scale its features by the training set's median and IQR.

    Using only training-set statistics avoids test data leakage. Funds with fewer than five days are excluded.
    """
    return split_and_scale(fund_daily_features(spark, data_dir))


def sentiment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the sign of daily sentiment predicts each fund's daily direction, with an exact binomial test.

    This is the baseline for the fund models. ``p_value`` is the probability that a fair coin does at least as well.
    """
    prediction = binarize(F.round("sentiment_mean", 9))
    counts = confusion_counts(
        fund_sentiment_asof(spark, data_dir), ["symbol"], "direction", prediction
    )
    return classification_metrics(counts).select(
        "symbol",
        F.col("n_cases").alias("n_days"),
        "n_correct",
        "accuracy",
        "precision_up",
        "recall_up",
        "f1_up",
        "p_value",
        format_p_value("p_value").alias("p_text"),
    )
