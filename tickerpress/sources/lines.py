"""Shared ingestion helpers for listing landed files, numbering their lines, and writing the results.

Lines are numbered within their input partition. A task reads each file split sequentially, so only one summary row per
split has to be sorted, and the lines themselves are never shuffled.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpress.operators.ordering import running_totals
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import SCHEMAS

_log = logging.getLogger(__name__)

REJECTED_SCHEMA = "file_path string, line string, reason string"
SPLIT_KEY = ("file_path", "split_start")

# Numeric prefix that some vendors add to header names, as in "1. open".
_NUMBERING = r"^\d+\. "

FieldMap = Mapping[str, str]


class IngestResult(NamedTuple):
    """The ``rows`` of an input table, and the files and lines that were ``rejected``."""

    rows: DataFrame
    rejected: DataFrame

    def store(self, outputs: Outputs, table: str) -> None:
        """Write ``<table>.parquet`` and ``<table>_rejected.parquet``, and log a warning if anything was rejected."""
        rejected_name = f"{table}_rejected.parquet"
        if count := outputs.tables(
            **{f"{table}.parquet": self.rows, rejected_name: self.rejected}
        )[rejected_name].count():
            _log.warning(
                "%d files or lines were not imported; %s lists them.",
                count,
                rejected_name,
            )


def cast_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match an input table's schema. Values that cannot be cast become null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.select(
        *(
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List matching files recursively, one row per file. Files are read only if the ``content`` column is used."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    return files.withColumnRenamed("path", "file_path")


def as_rejected_files(files: DataFrame, reason: Column) -> DataFrame:
    """Convert a file listing to rejected records with the given reason."""
    return files.select(
        "file_path", F.lit(None).cast("string").alias("line"), reason.alias("reason")
    )


def reject_by_extension(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return a rejected record for each file that does not have the expected extension."""
    unsupported = list_files(spark, folder).where(
        ~F.col("file_path").endswith(extension)
    )
    return as_rejected_files(unsupported, F.lit("unsupported file type"))


def extract_from_file_name(pattern: str) -> Column:
    """Extract the pattern's first capture group from the file name in ``file_path``."""
    return F.regexp_extract(F.substring_index("file_path", "/", -1), pattern, 1)


def percent_decode(text: Column) -> Column:
    """Decode percent escapes such as ``%2F``. Text containing an invalid escape is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def plain_name(name: str) -> str:
    """Normalize a vendor's header name: strip any numeric prefix, replace underscores with spaces, trim and lowercase."""
    return re.sub(_NUMBERING, "", name).replace("_", " ").strip().lower()


def plain_names(names: Column) -> Column:
    """Normalize an array column of header names, like :func:`plain_name`."""
    return F.transform(
        names,
        lambda name: F.lower(F.trim(F.regexp_replace(name, f"{_NUMBERING}|_", " "))),
    )


def resolve_headers(
    defaults: Mapping[str, Sequence[str]], field_map: FieldMap | None
) -> dict[str, Sequence[str]]:
    """Return the candidate header names for each field, with ``field_map`` overriding ``defaults``."""
    if unknown := set(field_map or ()) - set(defaults):
        raise ValueError(
            f"{min(unknown)} cannot be mapped; the fields are {', '.join(defaults)}."
        )
    return {**defaults, **{field: [name] for field, name in (field_map or {}).items()}}


def line_origin() -> list[Column]:
    """Return the :data:`SPLIT_KEY` columns of a file scan, and a ``position`` that is consecutive within each split.

    Materialize the resulting rows to keep their positions stable.
    """
    return [
        percent_decode(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
    ]


def summarize_splits(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``n_lines``, ``last_position`` and ``aggregates`` per split. Requires the :func:`line_origin` columns."""
    base_aggregates = (
        F.count("*").alias("n_lines"),
        F.max("position").alias("last_position"),
    )
    return materialize(lines.groupBy(*SPLIT_KEY).agg(*base_aggregates, *aggregates))


def with_id_offset(splits: DataFrame) -> DataFrame:
    """Add ``id_shift``, the offset from ``position`` to a global 1-based ID for each split's last ``n_lines`` lines."""
    totals = running_totals(splits, [], SPLIT_KEY, ["n_lines"])
    return totals.select(
        *splits.columns,
        (F.col("n_lines_so_far") - F.col("last_position")).alias("id_shift"),
    )
