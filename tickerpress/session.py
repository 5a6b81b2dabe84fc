"""SparkSession defaults and the settings that control broadcasting, salting and partitioning."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.tickerpress.maxGroupRows"
MAX_FIT_CELLS = "spark.tickerpress.maxFitCells"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName("tickerpress").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across several tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def max_fit_cells(spark: SparkSession) -> int:
    """Return the size (rows times features) above which a model's training data is distributed across the cluster."""
    return int(spark.conf.get(MAX_FIT_CELLS, "16000000"))


def broadcast_budget(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit only if it differed."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Override the shuffle partition count, if one is given, for streams started within the block."""
    with _SETTINGS_LOCK, with_setting(
        spark, _SHUFFLE_PARTITIONS, str(partitions or shuffle_partitions(spark))
    ):
        yield


def compute_partitions(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound work.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few tasks.
    """
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
