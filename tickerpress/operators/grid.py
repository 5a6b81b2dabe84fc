"""Align news articles to a dense grid of time blocks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.functions import times
from tickerpress.functions.times import BLOCK_HOURS
from tickerpress.operators.joins import Lookup

PLACEHOLDER_ARTICLE_NO = 0


def block_spine(articles: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """Return all blocks for each date that has an article, with block number, labels and article count (0 if empty).

    The result has only a few rows per day regardless of article volume, so unpartitioned windows over it are safe.
    """
    counts = F.array(
        *(F.count_if(F.col("slot") == slot) for slot in range(24 // hours))
    )
    return (
        articles.where(F.col("published_at").isNotNull())
        .select(
            F.to_date("published_at").alias("day"),
            times.block_of_day("published_at", hours).alias("slot"),
        )
        .groupBy("day")
        .agg(counts.alias("counts"))
        .select("day", F.posexplode("counts").alias("slot", "article_count"))
        .withColumn(
            "block_start",
            times.add_seconds_to_date("day", F.col("slot") * (hours * 3600)),
        )
        .select(
            "block_start",
            F.row_number()
            .over(Window.orderBy("block_start"))
            .cast("bigint")
            .alias("block_no"),
            times.interval_label("block_start", hours).alias("interval_label"),
            times.time_block("block_start", hours).alias("time_block"),
            "article_count",
        )
    )


def block_grid(articles: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """Join timestamped articles to their blocks and add a placeholder row for each empty block.

    Placeholder rows have ``article_no`` set to :data:`PLACEHOLDER_ARTICLE_NO` and nulls in the other article columns.
    Articles must be numbered in time order, so that ``row_no``, the position in the grid, is derived without a sort.
    """
    blocks = block_spine(articles, hours)
    window = Window.orderBy("block_start")
    is_empty = F.col("article_count") == 0
    running_totals = {
        "_articles": F.sum("article_count").over(window),
        "_placeholders": F.count_if(is_empty).over(window),
    }
    spine = Lookup(blocks.withColumns(running_totals), ["block_start"])
    timestamped = articles.where(F.col("published_at").isNotNull())
    joined = spine.join_to(
        timestamped.withColumn("block_start", times.block_start("published_at", hours))
    )
    placeholders = spine.table.where(is_empty).withColumn(
        "article_no", F.lit(PLACEHOLDER_ARTICLE_NO).cast("bigint")
    )
    row_no = F.col("_placeholders") + F.when(is_empty, F.col("_articles")).otherwise(
        F.col("article_no")
    )
    columns = dict.fromkeys(
        ["block_start", "article_no", *blocks.columns, *articles.columns]
    )
    return joined.unionByName(placeholders, allowMissingColumns=True).select(
        *columns, row_no.alias("row_no")
    )
