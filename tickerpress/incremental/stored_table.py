"""A versioned Parquet table with atomic, crash-safe partition replacement."""

import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerpress.incremental.partitions import PARTITION_COL, partition_predicate
from tickerpress.sources import filesystem
from tickerpress.sources.tables import create_empty_df

# Reads plan one scan per folder. At this limit, an update compacts the smaller half of the folders into its new one.
MAX_FOLDERS = 16


class StoredTable:
    """A single-writer table partitioned by the integer column :data:`PARTITION_COL`.

    An in-place overwrite deletes before it writes, so a failure in between loses data. Instead, each update writes to
    a new folder and commits by publishing a small numbered manifest that maps each folder to its partitions.
    Nothing is ever deleted; :meth:`unused_folders` lists the folders a retention job may remove. Opening a table
    that was written with different ``settings`` raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        **settings: object,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._seen = {
            "number": 0,
            "settings": settings,
            "notes": {},
            "folders": {},
            "changed": [],
        }
        if (stored_settings := self.latest()["settings"]) != settings:
            raise ValueError(
                f"{self.path} was written with {stored_settings}, not with {settings}."
            )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number}.json"

    def _version(self, number: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._version_path(number)))

    def latest(self) -> dict:
        """Return the latest manifest, including its version ``number`` and ``notes`` (commit metadata).

        Version numbers are contiguous, so the latest can be found by exponential search.
        """
        number, step = self._seen["number"], 1
        while step:
            if filesystem.exists(self.spark, self._version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._seen["number"]:
            self._seen = self._version(number)
        return self._seen

    def partitions(self) -> set[int]:
        """Return the IDs of all committed partitions."""
        return set().union(*self.latest()["folders"].values())

    def changed_since(self, number: int) -> set[int]:
        """Return the IDs of the partitions replaced after version ``number``."""
        return set().union(
            *(
                self._version(version + 1)["changed"]
                for version in range(number, self.latest()["number"])
            )
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later updates don't affect the result."""
        requested_ids = None if partitions is None else set(partitions)
        reader = self.spark.read.schema(self.schema)
        ids_by_folder = {
            folder: ids if requested_ids is None else requested_ids & set(ids)
            for folder, ids in self.latest()["folders"].items()
        }
        dfs = [
            reader.parquet(f"{self.path}/data/{folder}").where(partition_predicate(ids))
            for folder, ids in ids_by_folder.items()
            if ids
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, self.schema)
        )

    def replace(
        self, partitions: Iterable[int], rows: DataFrame, **notes: object
    ) -> None:
        """Atomically replace the given partitions with ``rows`` and record ``notes`` as commit metadata."""
        current_manifest = self.latest()
        changed_partitions = set(partitions)
        new_folder = uuid.uuid4().hex
        folders = {
            folder: remaining_ids
            for folder, ids in current_manifest["folders"].items()
            if (remaining_ids := sorted(set(ids) - changed_partitions))
        }
        if changed_partitions:
            compaction_candidates = (
                sorted(folders, key=lambda folder: len(folders[folder]))
                if len(folders) >= MAX_FOLDERS
                else []
            )
            compacted_partitions = [
                partition
                for folder in compaction_candidates[: len(compaction_candidates) // 2]
                for partition in folders.pop(folder)
            ]
            rows = rows.select(*self.schema.names)
            # A local sort enables Parquet page skipping on read and keeps skewed partitions spread across tasks.
            output_df = (
                rows.union(self.read(compacted_partitions))
                if compacted_partitions
                else rows
            ).sortWithinPartitions(PARTITION_COL)
            output_df.write.parquet(f"{self.path}/data/{new_folder}")
            folders[new_folder] = sorted(changed_partitions.union(compacted_partitions))
        number = current_manifest["number"] + 1
        notes = current_manifest["notes"] | notes
        new_manifest = current_manifest | {
            "number": number,
            "notes": notes,
            "folders": folders,
            "changed": sorted(changed_partitions),
        }
        filesystem.publish_text(
            self.spark, self._version_path(number), json.dumps(new_manifest)
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of data folders not referenced by the current version."""
        active_folders = self.latest()["folders"]
        all_folders = filesystem.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]
