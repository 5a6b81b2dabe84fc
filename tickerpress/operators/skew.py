"""Key salting to spread hot keys, such as a high-volume news block or a paywall notice, across tasks."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.scratch import materialize_with_metrics
from tickerpress.session import max_group_rows

SALT = "_salt"

# Bounds the hot-key broadcast: the per-key row limit scales with the data so that fewer than this many keys exceed it.
_MAX_HOT_KEYS = 100_000


def _content_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable = [
        field.name
        for field in df.schema
        if not re.search(r"map<|variant", field.dataType.simpleString())
    ]
    return F.xxhash64(*map(named, hashable))


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    proxy_df: DataFrame | None = None,
    count: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a :data:`SALT` column to both sides of a join to limit the ``skewed_df`` rows per key and salt.

    Rows with a hot key are salted by content hash, which is deterministic across task retries. Matching
    ``lookup_df`` rows are replicated for every salt value. Other keys get salt 0 and are not replicated.

    Keys are counted in an extra pass over ``skewed_df``, or over ``proxy_df``, a cheaper table with a similar key
    distribution. That pass is skipped if ``count``, a column of ``lookup_df``, gives the number of rows each lookup
    row represents. The counts only affect load balancing.
    """
    limit = max_group_rows(skewed_df.sparkSession)
    key_hash = F.xxhash64(
        *(F.col(key).cast(skewed_df.schema.toNullable()[key].dataType) for key in keys)
    )
    if count is None:
        counts_df = (
            (skewed_df if proxy_df is None else proxy_df)
            .groupBy(key_hash.alias("_key_hash"))
            .count()
        )
    else:
        counts_df = (
            lookup_df.where(count > limit)
            .groupBy(key_hash.alias("_key_hash"))
            .agg(F.sum(count).alias("count"))
        )
    candidates_df, metrics = materialize_with_metrics(
        counts_df.where(F.col("count") > limit), rows=F.sum("count")
    )
    if not metrics["rows"]:
        zero_salt = F.lit(0).cast("bigint")
        return skewed_df.withColumn(SALT, zero_salt), lookup_df.withColumn(
            SALT, zero_salt
        )
    limit = max(limit, metrics["rows"] / _MAX_HOT_KEYS)
    hot_df = candidates_df.where(F.col("count") > limit).select(
        "_key_hash", F.ceil(F.col("count") / limit).alias("_salts")
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_df), "_key_hash", "left"
        )

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt_counts(skewed_df).withColumn(
        SALT, F.pmod(_content_hash(skewed_df), n_salts)
    )
    replicated_df = add_salt_counts(lookup_df).withColumn(
        SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    return salted_df.drop("_key_hash", "_salts"), replicated_df.drop(
        "_key_hash", "_salts"
    )
