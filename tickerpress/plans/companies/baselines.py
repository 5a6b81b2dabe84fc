"""Sentiment-only baselines for 4-hour returns, used to benchmark the embedding models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpress.functions.numbers import binarize
from tickerpress.functions.times import block_start
from tickerpress.models.least_squares import simple_regression
from tickerpress.operators import metrics
from tickerpress.operators.articles import (
    distinct_articles,
    filter_timestamped_articles,
)
from tickerpress.operators.bars import block_bars
from tickerpress.operators.panels import with_block_news
from tickerpress.plans.markets.bars import load_bars, load_block_returns
from tickerpress.sources.tables import load_table


def block_sentiment_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct article count, mean sentiment and return for each symbol and 4-hour block.

    News is market-wide, so all symbols share a block's count and mean. Distinct texts are weighted equally.
    """
    articles = distinct_articles(load_table(spark, data_dir, "scraped_articles"))
    return with_block_news(block_bars(load_bars(spark, data_dir)), articles)


def sentiment_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of 4-hour return on mean block sentiment for each symbol.

    The slope is the symbol's sensitivity to sentiment. It is null when sentiment has zero variance.
    """
    fits = simple_regression(
        block_sentiment_returns(spark, data_dir),
        ["symbol"],
        "mean_sentiment",
        "bar_return",
    )
    return fits.withColumnRenamed("n_rows", "n_blocks")


def _load_scored_cases(spark: SparkSession, data_dir: str, score: Column) -> DataFrame:
    """Count scored articles by block and score, and join the counts to each company's direction in that block."""
    scored = filter_timestamped_articles(
        load_table(spark, data_dir, "scraped_articles")
    ).where(F.col("sentiment").isNotNull())
    grouped = scored.groupBy(
        block_start("published_at").alias("block_start"), score.alias("score")
    )
    cases = load_block_returns(spark, data_dir).join_to(
        grouped.agg(F.count("*").alias("cases"))
    )
    return cases.withColumn("direction", binarize("actual"))


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-company and pooled confusion matrices of each scraped row's sentiment sign against block direction.

    This is the baseline a classifier must beat. Returns four rows per company, including zero counts.
    """
    cases = _load_scored_cases(spark, data_dir, binarize("sentiment"))
    counts = metrics.confusion_counts(
        cases, ["symbol"], "direction", "score", weight="cases"
    )
    pooled_count = F.sum("n").over(Window.partitionBy("predicted", "actual"))
    return metrics.confusion_matrix(counts, ["symbol"]).withColumn(
        "pooled_n", pooled_count
    )


def _sentiment_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.counts_by_threshold(
        _load_scored_cases(spark, data_dir, F.col("sentiment")),
        ["symbol"],
        "direction",
        "score",
        "cases",
    )


def sentiment_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's full ROC curve for sentiment as a predictor of block direction.

    The curve covers every possible sentiment threshold, with one point per distinct score plus the origin.
    """
    return metrics.roc_curve(_sentiment_threshold_counts(spark, data_dir), ["symbol"])


def sentiment_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's exact ROC AUC, which measures how well sentiment ranks up blocks above down blocks.

    An AUC of 0.5 is chance level. It is null for a company whose cases all have the same direction.
    """
    return metrics.roc_auc(_sentiment_threshold_counts(spark, data_dir), ["symbol"])
