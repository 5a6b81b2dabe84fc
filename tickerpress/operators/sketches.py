"""Approximate aggregations using mergeable, fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MERGE_GROUPS = 64


def estimate_distinct_counts(
    df: DataFrame, by: Sequence[str], **columns: Column
) -> DataFrame:
    """Return each group's ``n_rows`` and the approximate distinct count of each of ``columns``, ignoring nulls.

    Uses HyperLogLog sketches with a standard error under 1%.
    """
    hashes = (
        F.when(column.isNotNull(), F.xxhash64(column)).alias(name)
        for name, column in columns.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(name, 14)).alias(name)
        for name in columns
    )
    return (
        df.select(*by, *hashes)
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *estimates)
    )


def frequent_items(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values whose ``estimated_count`` is at least ``min_support`` times the exact row count, ``total``.

    The estimation error is at most a quarter of that threshold. Partial sketches are merged within a fixed number of
    groups so that no single task receives all of them, and the per-group estimates are then summed.
    """
    max_items = math.ceil(24 / min_support)
    return (
        df.select(
            column, (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
        )
        .groupBy("_merge_group")
        .agg(
            F.expr(f"approx_top_k(`{column}`, {max_items}, {max_items})").alias(
                "items"
            ),
            F.count("*").alias("rows"),
        )
        .withColumn("total", F.sum("rows").over(Window.partitionBy()))
        .select(F.inline("items"), "total")
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimated_count"), F.max("total").alias("total"))
        .where(F.col("estimated_count") >= F.col("total") * min_support)
    )
