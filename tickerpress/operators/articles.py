"""Cleaning and deduplication of scraped news articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.numbers import finite
from tickerpress.functions.text import text_hash
from tickerpress.functions.times import (
    add_seconds_to_date,
    publish_timestamp,
    seconds_of_day,
)
from tickerpress.operators.joins import Lookup
from tickerpress.operators.ordering import number_rows
from tickerpress.scratch import materialize

ARTICLE_FIELDS = (
    "first_scrape_id",
    "published_at",
    "title",
    "text",
    "sentiment",
    "sources",
    "copies",
)

# Each field takes the first non-null value among duplicates; "<name>_from" tracks the source row's scrape_id.
_FIRST_NON_NULL_FIELDS = ("publish_date", "publish_seconds", "title")

_PREFIX_CHARS = 64


def article_text() -> Column:
    """Return a scraped row's full text, falling back to the partial body if it is null."""
    return F.coalesce("article_text", "body_partial")


def _with_time_and_score(scraped: DataFrame) -> DataFrame:
    published_at = publish_timestamp("publish_date", "publish_time")
    return scraped.withColumns(
        {"published_at": published_at, "sentiment": finite("sentiment")}
    )


def clean_articles(scraped: DataFrame) -> DataFrame:
    """Add ``published_at`` and ``text``, and replace non-finite sentiment with null. No rows are dropped."""
    return _with_time_and_score(scraped).withColumn("text", article_text())


def filter_timestamped_articles(scraped: DataFrame) -> DataFrame:
    """Add ``published_at``, drop rows where it is null, and replace non-finite sentiment with null."""
    return _with_time_and_score(scraped).where(F.col("published_at").isNotNull())


def _merge_by_text(partials: DataFrame, outlets_agg: Column) -> DataFrame:
    return partials.groupBy("text_hash").agg(
        F.first("text").alias("text"),
        F.min("first_scrape_id").alias("first_scrape_id"),
        *(
            F.min_by(name, f"{name}_from").alias(name)
            for name in _FIRST_NON_NULL_FIELDS
        ),
        *(
            F.min(f"{name}_from").alias(f"{name}_from")
            for name in _FIRST_NON_NULL_FIELDS
        ),
        *(
            F.sum(name).alias(name)
            for name in ("sentiment_sum", "sentiment_count", "copies")
        ),
        outlets_agg.alias("outlets"),
    )


def aggregate_duplicates(scraped: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Return one mergeable summary per distinct full text, optionally truncating its ``text`` to ``max_chars``.

    Duplicates are partially aggregated before the shuffle, so even a very frequent text costs one row per task. The
    grouping key is the text's hash, so a plan that doesn't need the text never shuffles it.
    """
    field_exprs = dict(
        zip(
            _FIRST_NON_NULL_FIELDS,
            (
                F.col("publish_date"),
                seconds_of_day("publish_time"),
                F.col("article_title"),
            ),
        )
    )
    partials = scraped.where(article_text().isNotNull()).select(
        text_hash(article_text()).alias("text_hash"),
        (
            article_text()
            if max_chars is None
            else F.substring(article_text(), 1, max_chars)
        ).alias("text"),
        F.col("scrape_id").alias("first_scrape_id"),
        *(expr.alias(name) for name, expr in field_exprs.items()),
        *(
            F.when(expr.isNotNull(), F.col("scrape_id")).alias(f"{name}_from")
            for name, expr in field_exprs.items()
        ),
        finite("sentiment").alias("sentiment_sum"),
        finite("sentiment").isNotNull().cast("bigint").alias("sentiment_count"),
        F.lit(1).alias("copies"),
        "source_title",
    )
    return _merge_by_text(partials, F.collect_set("source_title"))


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per text. Expects a few summaries per text, built from disjoint rows."""
    return _merge_by_text(
        summaries, F.array_distinct(F.flatten(F.collect_list("outlets")))
    )


def finalize_articles(summaries: DataFrame) -> DataFrame:
    """Convert summaries to articles with the columns in :data:`ARTICLE_FIELDS`."""
    return summaries.withColumns(
        {
            "published_at": add_seconds_to_date("publish_date", "publish_seconds"),
            "sentiment": F.try_divide("sentiment_sum", "sentiment_count"),
            "sources": F.array_join(F.sort_array("outlets"), "; "),
        }
    ).select(*ARTICLE_FIELDS)


def distinct_articles(scraped: DataFrame) -> DataFrame:
    """Deduplicate by text into unnumbered articles with first non-null time and title, mean sentiment and outlets."""
    return finalize_articles(aggregate_duplicates(scraped))


def _with_tiebreak_text(articles: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the tiebreaker ``_whole``: the full text for articles that tie on timestamp and text prefix, else null."""
    keyed = articles.withColumn("_tie", F.xxhash64("published_at", "_opening"))
    tie_keys = Lookup(
        keyed.groupBy("_tie").count().where(F.col("count") > 1).select("_tie"), ["_tie"]
    )
    if tie_keys.is_empty:
        return articles.withColumn("_whole", F.lit(None).cast("string"))
    tied_articles = Lookup(tie_keys.join_to(keyed, "left_semi"), ["first_scrape_id"])
    with_text = texts.withColumnRenamed("text", "_whole").join(
        tied_articles.hinted, "first_scrape_id"
    )
    return (
        tie_keys.join_to(keyed, "left_anti")
        .unionByName(materialize(with_text), allowMissingColumns=True)
        .drop("_tie")
    )


def dedup_articles(
    scraped: DataFrame, columns: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Deduplicate like :func:`distinct_articles` and assign ``article_no`` by timestamp (nulls last), then full text.

    Articles are merged by text hash and sorted by timestamp and text prefix. The full text is fetched, and used for
    sorting and partitioning, only for articles that tie on both. The numbered rows are materialised, so request only
    the ``columns`` you need. If ``text`` is requested, it is joined back afterwards.
    """
    texts = scraped.select(
        F.col("scrape_id").alias("first_scrape_id"), article_text().alias("text")
    )
    metadata_cols = dict.fromkeys(
        [
            "first_scrape_id",
            "published_at",
            *(name for name in columns if name != "text"),
        ]
    )
    deduplicated = finalize_articles(aggregate_duplicates(scraped, _PREFIX_CHARS))
    articles = materialize(
        deduplicated.select(*metadata_cols, F.col("text").alias("_opening"))
    )
    text_sort_cols = ["_opening", "_whole"]
    sort_keys = [F.asc_nulls_last("published_at"), *text_sort_cols]
    numbered = number_rows(
        _with_tiebreak_text(articles, texts),
        sort_keys,
        "article_no",
        drop=text_sort_cols,
    )
    if "text" in columns:
        numbered = texts.join(numbered.hint("merge"), "first_scrape_id")
    return numbered.select("article_no", *columns)
