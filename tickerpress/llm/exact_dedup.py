"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. The directory maps the key's leading bits to a bucket, which covers a range of keys. A
bucket that overflows is split on the next bit, and the directory doubles when a bucket's local depth exceeds the
global depth. Each bucket is processed by one task, which compares texts with the same key byte by byte, chains hash
collisions, and writes the bucket as Parquet. Texts are processed with DataFrame operations only.
"""

import json
import math
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.staging import stage_lookup, split_by_key_filter, stage
from tickerpress.llm.tables import constant, unique_column_name
from tickerpress.operators.skew import SALT, salt_hot_keys
from tickerpress.scratch import new_scratch_path
from tickerpress.session import compute_partitions
from tickerpress.sources.filesystem import publish_text, read_text
from tickerpress.sources.tables import create_empty_df

ENTRY_SCHEMA = "key bigint, chain int, digest binary, size bigint, keep_id bigint, group_size bigint, text string"

_KEY_BITS = 63
# Caps the directory at about a million slots. Beyond 128 TB of text, buckets exceed their default size instead.
_MAX_DEPTH = 20
_MIN_BUCKET_BYTES = 1 << 16
_ENTRY_OVERHEAD = 100
_DIRECTORY_FILE = "directory.json"


def normalize_whitespace(text_col: str) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as empty. The regex skips single spaces."""
    return F.regexp_replace(
        F.coalesce(named(text_col), F.lit("")), r"\s(?:\s+|(?<! ))", " "
    )


@dataclass(frozen=True)
class Bucket:
    """A bucket for keys whose first ``depth`` bits equal ``prefix``. ``path`` locates its entries, if it has any."""

    depth: int = 0
    prefix: int = 0
    path: str | None = None

    def slots(self, global_depth: int) -> range:
        """Return the directory slots that point to this bucket at the given global depth."""
        suffix_bits = global_depth - self.depth
        return range(self.prefix << suffix_bits, (self.prefix + 1) << suffix_bits)

    def split(self, should_split: Callable[["Bucket"], bool]) -> list["Bucket"]:
        """Recursively halve this bucket while ``should_split`` holds, and return the buckets in key order."""
        if not should_split(self):
            return [self]
        return [
            child
            for bit in (0, 1)
            for child in Bucket(self.depth + 1, 2 * self.prefix + bit).split(
                should_split
            )
        ]


def _hash_slot(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth).cast("int")


def _build_bucket_size_lookup(
    key_sizes: DataFrame, depth: int
) -> Callable[[Bucket], int]:
    """Return a function that computes the byte size of any bucket up to ``depth`` from per-slot totals."""
    slot_sizes = dict(
        map(tuple, key_sizes.groupBy(_hash_slot(depth)).agg(F.sum("size")).collect())
    )
    prefix_sums = [
        0,
        *accumulate(slot_sizes.get(slot, 0) for slot in range(1 << depth)),
    ]
    return (
        lambda bucket: prefix_sums[bucket.slots(depth).stop]
        - prefix_sums[bucket.slots(depth).start]
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _add_digest_and_size(texts: DataFrame) -> DataFrame:
    size = F.octet_length("text").cast("bigint") + _ENTRY_OVERHEAD
    return texts.withColumns({"digest": _digest(F.col("text")), "size": size})


def _merge_identical_texts(df: DataFrame) -> DataFrame:
    aggregations = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    return df.groupBy("bucket", "key", "text").agg(*aggregations)


@dataclass(frozen=True)
class HashIndex:
    """A version of the index, backed by immutable files. ``HashIndex(spark)`` creates an empty index.

    Keys are ``key_bits`` bits long. Shorter keys collide more often, which lengthens chains without affecting results.
    """

    spark: SparkSession
    buckets: tuple[Bucket, ...] = (Bucket(),)
    key_bits: int = _KEY_BITS

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Load the index version that :meth:`insert` wrote to ``folder``."""
        metadata = json.loads(read_text(spark, f"{folder}/{_DIRECTORY_FILE}"))
        return cls(
            spark,
            tuple(Bucket(*fields) for fields in metadata["buckets"]),
            metadata["key_bits"],
        )

    @property
    def depth(self) -> int:
        return max(bucket.depth for bucket in self.buckets)

    @property
    def directory(self) -> list[int]:
        """The bucket id for each key prefix of :attr:`depth` bits."""
        depth = self.depth
        return [
            bucket_id
            for bucket_id, bucket in enumerate(self.buckets)
            for _ in bucket.slots(depth)
        ]

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with its smallest id, occurrence count and collision chain position."""
        paths = [bucket.path for bucket in self.buckets if bucket.path]
        return (
            self.spark.read.schema(ENTRY_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, ENTRY_SCHEMA)
        )

    def _key(self) -> Column:
        return F.shiftleft(
            F.shiftrightunsigned(F.xxhash64("text"), 64 - self.key_bits),
            _KEY_BITS - self.key_bits,
        )

    def _grown(
        self, probes: DataFrame, folder: str, bucket_bytes: int
    ) -> tuple["HashIndex", list[bool]]:
        """Return a bucket layout resized for the incoming texts, and a flag per bucket indicating skew.

        Distinct texts hash uniformly, so two bits beyond what the data volume requires are enough. A bucket that still
        overflows is skewed by duplicates, which further splitting cannot separate.
        """
        key_sizes = probes.select("key", "size").unionByName(
            self.entries().select("key", "size")
        )
        total_bytes = key_sizes.agg(F.sum("size")).first()[0] or 1
        capacity = min(
            bucket_bytes,
            max(total_bytes // compute_partitions(self.spark), _MIN_BUCKET_BYTES),
        )
        depth = max(
            self.depth,
            min(
                math.ceil(math.log2(total_bytes / capacity)) + 2,
                self.key_bits,
                _MAX_DEPTH,
            ),
        )
        bucket_size = _build_bucket_size_lookup(key_sizes, depth)
        incoming_size = _build_bucket_size_lookup(probes, depth)

        def should_split(bucket: Bucket) -> bool:
            return bucket.depth < depth and bucket_size(bucket) > capacity

        buckets = []
        for existing in self.buckets:
            for child in (
                existing.split(should_split) if incoming_size(existing) else [existing]
            ):
                needs_write = incoming_size(existing) and bucket_size(child)
                buckets.append(
                    replace(child, path=f"{folder}/bucket={len(buckets)}")
                    if needs_write
                    else child
                )
        return replace(self, buckets=tuple(buckets)), [
            bucket_size(bucket) > capacity for bucket in buckets
        ]

    def _write(self, df: DataFrame, skew_flags: list[bool], folder: str) -> None:
        """Repartition by bucket, deduplicate and write. Skewed buckets are pre-aggregated before repartitioning."""
        bucketed = df.withColumn(
            "bucket",
            F.get(constant(self.directory, "array<int>"), _hash_slot(self.depth)),
        )
        if any(skew_flags):
            is_skewed = F.get(constant(skew_flags, "array<boolean>"), F.col("bucket"))
            bucketed = bucketed.where(~is_skewed).unionByName(
                _merge_identical_texts(bucketed.where(is_skewed))
            )
        deduped = _merge_identical_texts(
            bucketed.repartitionById(len(self.buckets), "bucket")
        )
        chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text"))
        _add_digest_and_size(deduped.withColumn("chain", chain)).write.partitionBy(
            "bucket"
        ).parquet(folder, compression="zstd")

    def insert(
        self,
        docs: DataFrame,
        folder: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        bucket_bytes: int = 128 << 20,
    ) -> tuple["HashIndex", DataFrame]:
        """Insert documents and return the new version and their index-wide :func:`find_exact_duplicates` results.

        The version is written to ``folder``, which must be new and defaults to a path in the shared checkpoint folder.
        Buckets with no incoming texts reuse their files. The directory is published last, so a failed run never
        commits a version.
        """
        folder = folder or new_scratch_path(self.spark, "hash-index")
        # explode() acts as an optimizer barrier; without it, the text would be normalized again in every filter.
        text = F.explode(F.array(normalize_whitespace(text_col)))
        texts = docs.select(
            named(id_col).cast("bigint").alias("id"), text.alias("text")
        ).withColumn("key", self._key())
        probes = stage(_add_digest_and_size(texts).drop("text"))

        new_index, skew_flags = self._grown(probes, f"{folder}/buckets", bucket_bytes)
        to_rewrite = replace(
            self, buckets=tuple(set(self.buckets) - set(new_index.buckets))
        ).entries()
        inserts = texts.select(
            "key",
            "text",
            F.col("id").alias("keep_id"),
            F.lit(1).cast("bigint").alias("group_size"),
        )
        new_index._write(
            inserts.unionByName(to_rewrite.select(*inserts.columns)),
            skew_flags,
            f"{folder}/buckets",
        )
        metadata = {
            "key_bits": self.key_bits,
            "buckets": list(map(astuple, new_index.buckets)),
        }
        publish_text(self.spark, f"{folder}/{_DIRECTORY_FILE}", json.dumps(metadata))

        # The write tasks already compared the bytes, so the digest is enough to find an entry in its collision chain.
        salted_probes, salted_entries = salt_hot_keys(
            probes.drop("size"), new_index.entries(), ["key"], count=F.col("group_size")
        )
        matched = salted_probes.join(
            salted_entries.hint("merge"), ["key", "digest", SALT]
        )
        return new_index, matched.select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the integer id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are byte-identical after :func:`normalize_whitespace`; null is treated as empty. The
    smallest id in each group is kept, with null ids ranked last. Repeated rows each count towards ``group_size`` and
    get the same result. Other columns are ignored, and empty input returns no rows.
    """
    return HashIndex(docs.sparkSession).insert(docs, None, id_col, text_col)[1]


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one unchanged row per distinct text, as chosen by :func:`find_exact_duplicates`.

    Ties are broken arbitrarily. Rows with no duplicate in the index are not shuffled again.
    """
    doc_id = named(id_col).cast("bigint")
    key_col = unique_column_name(docs, "identity")
    index, results = HashIndex(docs.sparkSession).insert(
        docs.select(doc_id, named(text_col)).toDF("doc_id", "text")
    )
    duplicate_ids = stage_lookup(
        results.where(F.col("group_size") > 1).select("doc_id")
    )
    candidates, passthrough = split_by_key_filter(docs, doc_id, duplicate_ids, "doc_id")
    dedup_key = F.struct(
        doc_id.alias("keep_id"), _digest(normalize_whitespace(text_col)).alias("digest")
    )
    keep_keys = index.entries().select(F.struct("keep_id", "digest").alias(key_col))
    deduped = (
        candidates.withColumn(key_col, dedup_key)
        .dropDuplicates([key_col])
        .join(keep_keys.hint("merge"), key_col, "left_semi")
    )
    return passthrough.union(deduped.select(*map(named, docs.columns)))
