"""Sentiment aggregations by day, block and class, and scoring from classifier logits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.numbers import finite
from tickerpress.functions.sentiment import CLASSES, class_probabilities
from tickerpress.functions.times import BLOCK_HOURS, block_start


def daily_statistics(articles_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, sample standard deviation and count of finite sentiment scores per ``publish_date``.

    Undefined statistics default to 0. Supports streaming DataFrames.
    """
    score = finite("sentiment")
    return (
        articles_df.where(F.col("publish_date").isNotNull())
        .groupBy(*by, F.col("publish_date").alias("news_date"))
        .agg(
            F.coalesce(F.avg(score), F.lit(0.0)).alias("sentiment_mean"),
            F.coalesce(F.stddev_samp(score), F.lit(0.0)).alias("sentiment_std"),
            F.count(score).alias("sentiment_count"),
        )
    )


def block_sentiment(articles_df: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """Compute ``article_count`` and ``mean_sentiment`` for each block with at least one article."""
    return (
        articles_df.groupBy(block_start("published_at", hours).alias("block_start"))
        .agg(
            F.count("*").alias("article_count"),
            F.avg("sentiment").alias("mean_sentiment"),
        )
        .where(F.col("block_start").isNotNull())
    )


def class_counts(label: Column) -> list[Column]:
    """Return the ``n_positive``, ``n_neutral`` and ``n_negative`` aggregate expressions for a sentiment label."""
    return [F.count_if(label == name).alias(f"n_{name.lower()}") for name in CLASSES]


def with_sentiment_scores(
    df: DataFrame, logits_col: str, has_text: Column
) -> DataFrame:
    """Add the three class probabilities and ``sentiment_score`` (positive minus negative). All are 0 without text."""
    probabilities = class_probabilities(logits_col)
    scored_df = df.withColumns(
        {
            name: F.when(has_text, prob).otherwise(0.0)
            for name, prob in probabilities.items()
        }
    )
    return scored_df.withColumn(
        "sentiment_score", F.col("positive_prob") - F.col("negative_prob")
    )
