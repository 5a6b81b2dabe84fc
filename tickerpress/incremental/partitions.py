"""Table partitioning by day and key hash bucket, which limits the data rewritten for late-arriving rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COL = "partition_no"
DEFAULT_NUM_BUCKETS = 16

# Partition ID = days since the Unix epoch * _MAX_BUCKETS_PER_DAY + bucket.
_MAX_BUCKETS_PER_DAY = 10_000
_IN_LIST_THRESHOLD = 100


def add_partition_column(
    df: DataFrame, time_col: str, key_col: str, num_buckets: int
) -> DataFrame:
    """Add the partition ID column. Rows with a null ``time_col`` are assigned to 1970-01-01."""
    if not 0 < num_buckets <= _MAX_BUCKETS_PER_DAY:
        raise ValueError(f"A day has 1 to {_MAX_BUCKETS_PER_DAY} buckets.")
    epoch_day = F.coalesce(F.unix_date(F.to_date(time_col)), F.lit(0)).cast("bigint")
    return df.withColumn(
        PARTITION_COL,
        epoch_day * _MAX_BUCKETS_PER_DAY + F.pmod(F.xxhash64(key_col), num_buckets),
    )


def filter_same_day_partitions(
    partitions: Iterable[int], reference_partitions: Iterable[int]
) -> set[int]:
    """Return the ``partitions`` that share a day with any of ``reference_partitions``."""
    days = {reference // _MAX_BUCKETS_PER_DAY for reference in reference_partitions}
    return {
        partition
        for partition in partitions
        if partition // _MAX_BUCKETS_PER_DAY in days
    }


def filter_same_bucket_partitions(
    partitions: Iterable[int], reference_partitions: Iterable[int]
) -> set[int]:
    """Return the ``partitions`` that share a bucket with any of ``reference_partitions``."""
    buckets = {reference % _MAX_BUCKETS_PER_DAY for reference in reference_partitions}
    return {
        partition
        for partition in partitions
        if partition % _MAX_BUCKETS_PER_DAY in buckets
    }


def collect_partition_ids(df: DataFrame) -> set[int]:
    """Collect the distinct partition IDs to the driver. The result is bounded by the number of days and buckets."""
    return set(df.agg(F.collect_set(PARTITION_COL)).first()[0])


def partition_predicate(partitions: Iterable[int]) -> Column:
    """Build a predicate that matches rows in the given partitions.

    An IN list is pushed down to the Parquet scan. A long, dense list would be slow to plan, so it is replaced by a
    range filter for pushdown plus a single literal listing the buckets for each day.
    """
    sorted_ids = sorted(partitions)
    partition_col = F.col(PARTITION_COL)
    if not sorted_ids:
        return F.lit(False)
    first_day = sorted_ids[0] // _MAX_BUCKETS_PER_DAY
    last_day = sorted_ids[-1] // _MAX_BUCKETS_PER_DAY
    if len(sorted_ids) <= max(
        _IN_LIST_THRESHOLD, (last_day - first_day) // _IN_LIST_THRESHOLD
    ):
        return F.expr(
            f"{PARTITION_COL} IN ({', '.join(f'{partition:d}L' for partition in sorted_ids)})"
        )
    buckets_by_day: list[list[int]] = [[] for _ in range(first_day, last_day + 1)]
    for partition in sorted_ids:
        buckets_by_day[partition // _MAX_BUCKETS_PER_DAY - first_day].append(
            partition % _MAX_BUCKETS_PER_DAY
        )
    day_offset = F.expr(
        f"int(({PARTITION_COL} - ({first_day * _MAX_BUCKETS_PER_DAY}L)) div {_MAX_BUCKETS_PER_DAY})"
    )
    buckets = F.get(
        F.from_json(F.lit(str(buckets_by_day)), "array<array<bigint>>"), day_offset
    )
    return partition_col.between(sorted_ids[0], sorted_ids[-1]) & F.array_contains(
        buckets, F.pmod(partition_col, _MAX_BUCKETS_PER_DAY)
    )
