"""A persistent table of deduplicated articles that merges late-arriving duplicates with no lateness limit."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.incremental.partitions import (
    DEFAULT_NUM_BUCKETS,
    PARTITION_COL,
    add_partition_column,
    filter_same_bucket_partitions,
    collect_partition_ids,
)
from tickerpress.incremental.stored_table import StoredTable
from tickerpress.operators.articles import (
    combine_summaries,
    finalize_articles,
    aggregate_duplicates,
)
from tickerpress.operators.joins import Lookup, upsert_rows
from tickerpress.scratch import materialize
from tickerpress.sources.tables import SCHEMAS, create_empty_df


def _add_to_ranges(ranges: list[list[int]], value: int) -> list[list[int]]:
    """Return the inclusive ranges with ``value`` added, merging adjacent ranges."""
    merged: list[list[int]] = []
    for start, end in sorted([*ranges, [value, value]]):
        if merged and merged[-1][1] + 1 == start:
            start = merged.pop()[0]
        merged.append([start, end])
    return merged


class ArticleTable:
    """Stores one mergeable summary per distinct text, partitioned by publish date and bucketed by text hash.

    With ``keep_text=False``, only the hash of the text is stored, which is enough for article counts and averages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep_text: bool = True,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self.keep_text, self.buckets = keep_text, buckets
        empty_df = self._partitioned(
            self._summaries(create_empty_df(spark, SCHEMAS["scraped_articles"]))
        )
        self.table = StoredTable(
            spark, path, empty_df.schema, keep_text=keep_text, buckets=buckets
        )

    def _summaries(self, scraped_df: DataFrame) -> DataFrame:
        return aggregate_duplicates(scraped_df, None if self.keep_text else 0)

    def _partitioned(self, summaries_df: DataFrame) -> DataFrame:
        return add_partition_column(
            summaries_df, "publish_date", "text_hash", self.buckets
        )

    def merge(self, batch_df: DataFrame, batch_id: int, feed: str = "") -> None:
        """Merge a batch of scraped rows. Batches may arrive in any order; already applied batch IDs are skipped.

        Duplicates are counted, so only the ID distinguishes a replay from a new batch. IDs are scoped to a single
        ``feed``, such as a stream and its checkpoint, so batches from any other feed are rejected.
        """
        metadata = {"feed": feed, "applied": []} | self.table.latest()["notes"]
        if metadata["feed"] != feed:
            raise ValueError(
                f"{self.table.path} holds batches of the feed {metadata['feed']!r}, not of {feed!r}."
            )
        if any(start <= batch_id <= end for start, end in metadata["applied"]):
            return
        incoming_df = materialize(self._summaries(batch_df))
        keys_df = self._partitioned(incoming_df).select("text_hash", PARTITION_COL)
        key_lookup = Lookup(
            keys_df, ["text_hash"], partitions=F.collect_set(PARTITION_COL)
        )
        # An existing text can be under any date, but only in its hash bucket. A late duplicate may change its date.
        candidates_df = self.table.read(
            filter_same_bucket_partitions(
                self.table.partitions(), key_lookup.measured["partitions"]
            )
        )
        matched_df = candidates_df.join(key_lookup.hinted, "text_hash", "left_semi")
        updated_df = self._partitioned(
            combine_summaries(matched_df.drop(PARTITION_COL).unionByName(incoming_df))
        )
        changed_partitions = collect_partition_ids(
            matched_df.select(PARTITION_COL).union(updated_df.select(PARTITION_COL))
        )
        merged_df = upsert_rows(
            self.table.read(changed_partitions).drop(PARTITION_COL),
            incoming_df,
            key_lookup,
            combine_summaries,
        )
        applied_ranges = _add_to_ranges(metadata["applied"], batch_id)
        self.table.replace(
            changed_partitions,
            self._partitioned(merged_df),
            feed=feed,
            applied=applied_ranges,
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return finalize_articles(self.table.read(partitions))
