"""Deduplication, time bucketing and profiling of the scraped corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.numbers import finite
from tickerpress.functions.sentiment import CLASSES, sentiment_class
from tickerpress.functions.text import tokenize_body, word_count
from tickerpress.functions.times import minute_start
from tickerpress.operators.articles import (
    dedup_articles,
    distinct_articles,
    clean_articles,
)
from tickerpress.operators.grid import block_grid, block_spine
from tickerpress.operators.ranking import histogram
from tickerpress.operators.reshape import conform
from tickerpress.operators.sentiment import class_counts
from tickerpress.operators.sketches import estimate_distinct_counts, frequent_items
from tickerpress.operators.terms import remove_stop_words
from tickerpress.scratch import materialize
from tickerpress.sources.files import read_table
from tickerpress.sources.landed import SCRAPER_HEADERS
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table, stop_list

GRID_FIELDS = ("first_scrape_id", "published_at", "title", "sentiment")
WORDS_PER_BIN = 10


def article_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scraped articles by exact text match and number them in time order.

    Outlets reprint stories, and a reprint is not new information. Returns one row per distinct text, with the first
    non-null date, time and title, the mean sentiment and all outlets.
    """
    return dedup_articles(load_table(spark, data_dir, "scraped_articles"))


def load_grid(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Load the 4-hour grid of deduplicated articles, pruned to the article ``columns`` that the caller needs."""
    required_columns = list(dict.fromkeys([*columns, "published_at"]))
    return block_grid(
        dedup_articles(
            load_table(spark, data_dir, "scraped_articles"), required_columns
        )
    )


def article_block_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket deduplicated articles into a dense grid of 4-hour blocks, with a placeholder row for each empty block.

    The grid is the time axis of the 4-hour study. It covers the dates that have news; articles without a timestamp
    are excluded.
    """
    grid = load_grid(spark, data_dir, GRID_FIELDS).drop("row_no")
    return Outputs(spark, output_dir, data_dir).table("article_block_grid", grid)


def block_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles per 4-hour block on dates with news, including empty blocks.

    Shows where news volume is high and where the grid will contain placeholders.
    """
    return block_spine(
        distinct_articles(load_table(spark, data_dir, "scraped_articles"))
    )


def _profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the profiling columns for each scraped row."""
    return clean_articles(load_table(spark, data_dir, "scraped_articles")).select(
        minute_start("published_at").alias("minute_start"),
        F.col("text").isNotNull().alias("has_text"),
        word_count("text").alias("words"),
        sentiment_class("sentiment").alias("sentiment_class"),
    )


def _class_count_aggregates() -> list[Column]:
    label = F.col("sentiment_class")
    return [
        F.count("*").alias("n_articles"),
        *class_counts(label),
        F.count_if(label.isNull()).alias("n_unscored"),
    ]


def _class_counts_by_minute(df: DataFrame) -> DataFrame:
    return (
        df.dropna(subset="minute_start")
        .groupBy("minute_start")
        .agg(*_class_count_aggregates())
    )


def _length_histogram(df: DataFrame) -> DataFrame:
    bins = histogram(df.where("has_text"), "words", WORDS_PER_BIN)
    return bins.select(
        (F.col("bin_no") * WORDS_PER_BIN).alias("bin_center"),
        F.col("n").alias("n_articles"),
    )


def minute_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scraped rows per minute, in total and by sentiment class.

    Used to chart sentiment over time. Duplicates are counted, and minutes without news have no row.
    """
    return _class_counts_by_minute(_profile_rows(spark, data_dir))


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped texts by length, in bins of ten words.

    Helps identify stubs, paywall notices and texts that exceed an encoder's input limit. Duplicates are counted.
    """
    return _length_histogram(_profile_rows(spark, data_dir))


def corpus_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the corpus in one row: its size, minutes covered, mean length and share of each sentiment class.

    Also writes the class counts, overall and per minute, and the word count histogram.
    """
    articles = materialize(_profile_rows(spark, data_dir))
    label = F.col("sentiment_class")
    percentages = {
        name: F.try_divide(F.count_if(label == name) * 100, F.count(label))
        for name in CLASSES
    }
    profile = articles.agg(
        F.count("*").alias("total_articles"),
        F.count_distinct("minute_start").alias("distinct_minutes"),
        F.round(F.avg("words"), 1).alias("mean_words"),
        *(
            F.round(pct, 1).alias(f"{name.lower()}_pct")
            for name, pct in percentages.items()
        ),
    )
    return Outputs(spark, output_dir, data_dir).with_details(
        "corpus_profile",
        profile,
        classes=articles.agg(*_class_count_aggregates()),
        classes_by_minute=_class_counts_by_minute(articles),
        lengths=_length_histogram(articles),
    )


def article_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scraped articles as CSV with the scraper's headers, then read them back.

    Shows that the round trip is lossless: multi-line text, quotes, blank rows and the difference between null and
    empty strings are all preserved. The only exception is non-finite sentiment, which becomes null.
    """
    scraped = load_table(spark, data_dir, "scraped_articles").withColumn(
        "sentiment", finite("sentiment")
    )
    renamed = conform(scraped, keep=list(SCRAPER_HEADERS), rename=SCRAPER_HEADERS)
    path = Outputs(spark, output_dir, data_dir).export("scraped_articles_csv", renamed)
    return read_table(spark, path, renamed.schema, "csv").toDF(*SCRAPER_HEADERS)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's distinct texts and active minutes in one pass, using fixed-size sketches.

    A cheap way to see which outlets mostly reprint. Returns one row per outlet; ``n_rows`` is exact.
    """
    articles = clean_articles(load_table(spark, data_dir, "scraped_articles"))
    minute = minute_start("published_at")
    return estimate_distinct_counts(
        articles,
        ["source_title"],
        distinct_texts=F.col("text"),
        distinct_minutes=minute,
    )


def approx_top_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the words that make up at least ``min_share`` of the corpus, with approximate counts, in one pass.

    Gives a quick overview of the corpus without shuffling its whole vocabulary. Stop words are excluded.
    """
    texts = clean_articles(load_table(spark, data_dir, "scraped_articles"))
    tokens = remove_stop_words(
        texts.select(F.explode(tokenize_body("text")).alias("word")),
        stop_list(spark, data_dir),
    )
    return frequent_items(tokens, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )
