"""Persistent price bar tables that handle new, late-arriving, duplicate and corrected rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.incremental.partitions import (
    DEFAULT_NUM_BUCKETS,
    PARTITION_COL,
    partition_predicate,
    add_partition_column,
    collect_partition_ids,
)
from tickerpress.incremental.stored_table import StoredTable
from tickerpress.operators.bars import BAR_KEY, block_bars, current_bars
from tickerpress.operators.joins import Lookup, upsert_rows
from tickerpress.sources.tables import SCHEMAS, create_empty_df


class BarTable:
    """Stores the latest bar for each symbol and timestamp. Upserts are idempotent and independent of batch order.

    Partitioned by day and bucketed by symbol. Set ``buckets`` so each holds at most a few hundred megabytes.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        self.buckets = buckets
        empty_df = self.partitioned(
            current_bars(create_empty_df(spark, SCHEMAS["company_bars"]))
        )
        self.table = StoredTable(spark, path, empty_df.schema, buckets=buckets)

    def partitioned(self, df: DataFrame, time_col: str = "bar_time") -> DataFrame:
        """Add this table's partition column, derived from each row's symbol and ``time_col``."""
        return add_partition_column(df, time_col, "symbol", self.buckets)

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert raw bars. Only partitions with new or corrected bars are rewritten, so a replay is a no-op."""
        valid_df = self.partitioned(batch_df.dropna(subset="bar_time"))
        key_lookup = Lookup(
            valid_df.select(*BAR_KEY, "bar_id", PARTITION_COL),
            BAR_KEY,
            partitions=F.collect_set(PARTITION_COL),
        )
        changed_partitions = set(key_lookup.measured["partitions"])
        if existing_partitions := changed_partitions & self.table.partitions():
            existing_df = key_lookup.join_to(
                self.read(existing_partitions), "left_semi"
            ).select(*BAR_KEY, F.col("bar_id").alias("known"))
            joined_df = key_lookup.table.where(
                partition_predicate(existing_partitions)
            ).join(existing_df, list(BAR_KEY), "left")
            changed_partitions -= existing_partitions - collect_partition_ids(
                joined_df.where("known IS NULL OR known < bar_id")
            )
        if changed_partitions:
            incoming_df = valid_df.where(
                ~partition_predicate(existing_partitions - changed_partitions)
            ).drop(PARTITION_COL)
            self.table.replace(
                changed_partitions,
                self.partitioned(
                    upsert_rows(
                        self.read(changed_partitions),
                        incoming_df,
                        key_lookup,
                        current_bars,
                    )
                ),
            )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self.table.read(partitions).drop(PARTITION_COL)


class BlockBarTable:
    """Stores 4-hour bars. A correction can lower a high, so changed partitions are reaggregated from stored bars."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        self.bars = BarTable(spark, f"{path}/bars", buckets)
        self.table = StoredTable(spark, f"{path}/blocks", self._blocks([]).schema)

    def _blocks(self, partitions: Iterable[int]) -> DataFrame:
        return self.bars.partitioned(
            block_bars(self.bars.read(partitions)), "block_start"
        )

    def update(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw bars and rebuild stale partitions, including any left by an interrupted update."""
        self.bars.upsert(batch_df)
        if stale_partitions := self.bars.table.changed_since(
            self.table.latest()["notes"].get("bars", 0)
        ):
            self.table.replace(
                stale_partitions,
                self._blocks(stale_partitions),
                bars=self.bars.table.latest()["number"],
            )

    def read(self) -> DataFrame:
        return self.table.read().drop(PARTITION_COL)
