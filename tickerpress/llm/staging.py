"""Checkpointing of intermediate results for shuffle-heavy operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.llm.tables import unique_column_name
from tickerpress.operators.joins import Lookup
from tickerpress.scratch import materialize, materialize_with_metrics, new_scratch_path
from tickerpress.session import with_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 6, 32


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and let Spark clean up the upstream shuffle files."""
    with with_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def stage_with_metrics(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` like :func:`stage` and also return the named aggregates over its rows."""
    with with_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_with_metrics(df, **aggregates)


def stage_iteration(df: DataFrame) -> DataFrame:
    """Stage an iteration's output like :func:`stage`, but as a Parquet table in the shared checkpoint directory.

    A checkpoint inherits its plan's size estimate, and every join multiplies two such estimates. Their digit count
    would grow exponentially across iterations until query planning hangs. A Parquet table reports its actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "round")
    with with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_lookup(df: DataFrame, *keys: str, **aggregates: Column) -> Lookup:
    """Stage the right side of many-to-one joins on ``keys``, collecting its ``rows`` count and the named aggregates.

    It is broadcast only if its measured size is within the session's threshold. Otherwise both sides are shuffled:
    ``join_to`` then salts the hot keys, while ``hinted`` is meant for joins on ids, which have no skew.
    """
    with with_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return Lookup(df, keys, rows=F.count("*"), **aggregates)


def split_by_key_filter(
    df: DataFrame, key: Column, lookup: Lookup, lookup_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in a :func:`stage_lookup` table and the rest.

    Rows with equal keys, including null, stay together; both keys must have the same type. Uses a Bloom filter of up to
    about a million 64-bit words. It saturates above roughly 30 million keys, so all rows then count as candidates.
    """
    num_keys = lookup.measured["rows"]
    if num_keys > _MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD:
        return df, df.limit(0)

    def compute_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        bit_positions = (
            F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        )
        num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        return F.pmod(F.shiftright(hashed, 18), num_words), first.bitwiseOR(
            second
        ).bitwiseOR(third)

    word_index, mask = compute_word_and_mask(F.col(lookup_key))
    bloom = lookup.table.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    bloom_col = unique_column_name(df, "bloom")
    broadcast_bloom = F.broadcast(
        bloom.select(F.struct("word", "bits").alias(bloom_col))
    )
    word_index, mask = compute_word_and_mask(key)
    might_contain = (word_index == F.col(bloom_col).word) & (
        F.col(bloom_col).bits.bitwiseAND(mask) == mask
    )
    return df.join(broadcast_bloom, might_contain, "left_semi"), df.join(
        broadcast_bloom, might_contain, "left_anti"
    )


def semi_join_lookup(
    df: DataFrame, lookup: Lookup, key: str, count: Column | None = None
) -> DataFrame:
    """Semi-join to a :func:`stage_lookup` table on ``key``, Bloom-filtering first if it is too large to broadcast.

    For skewed keys, pass the lookup's per-key row ``count``, which determines the keys to salt.
    """
    candidates = (
        df
        if lookup.fits_broadcast
        else split_by_key_filter(df, F.col(key), lookup, key)[0]
    )
    if count is None:
        return candidates.join(lookup.hinted, key, "left_semi")
    return lookup.join_to(candidates, "left_semi", count=count)
