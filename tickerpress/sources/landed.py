"""Ingest raw scraper and vendor files from landing directories into the input tables.

Nothing is dropped silently: every rejected file or line is reported with a reason.
"""

import csv
import io
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpress.concurrency import map_concurrently
from tickerpress.operators.joins import join_lookup
from tickerpress.operators.ordering import number_rows
from tickerpress.scratch import materialize
from tickerpress.session import with_setting
from tickerpress.sources.filesystem import first_line
from tickerpress.sources.lines import (
    REJECTED_SCHEMA,
    SPLIT_KEY,
    FieldMap,
    IngestResult,
    cast_to_table_schema,
    extract_from_file_name,
    line_origin,
    list_files,
    resolve_headers,
    reject_by_extension,
    plain_name,
    summarize_splits,
    with_id_offset,
)
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.price_files import bar_files, fund_files, quote_files
from tickerpress.sources.tables import SCHEMAS, SchemaError, create_empty_df

# Maps each table column to its header in the scraper's CSV files.
SCRAPER_HEADERS = {
    "publish_date": "Publish date",
    "publish_time": "Publish time",
    "article_title": "Article title",
    "article_text": "Article_Text",
    "body_partial": "Article body (partial)",
    "source_title": "Source title",
    "sentiment": "Sentiment",
}

_ROWS_PER_BATCH = 10_000
_CELLS = pa.list_(pa.struct([("col_name", pa.string()), ("cell_text", pa.string())]))
_ROW = pa.schema(
    [("file_path", pa.string()), ("row_no", pa.int64()), ("cells", _CELLS)]
)

# Number of extra fields allowed beyond the header's width. Matches Spark's default CSV maxColumns.
_SPARE_FIELDS = 20_480

Header = Sequence[str]


def _find_column(header: Header, *names: str) -> Column | None:
    """Return the column for the first of ``names`` found in the header, or None if there is no match."""
    normalized = [plain_name(name) for name in header]
    return next(
        (
            F.col(f"_c{normalized.index(name)}")
            for name in map(plain_name, names)
            if name in normalized
        ),
        None,
    )


def _read_csv_lines(
    spark: SparkSession,
    folder: str,
    select_columns: Callable[[Header], Mapping[str, Column | None]],
    multi_line: bool,
) -> IngestResult:
    """Read the columns that ``select_columns`` resolves from each header, adding a ``line_id`` in path and line order.

    Only the headers are read on the driver. Files with the same header share one scan, which splits large files across
    tasks unless ``multi_line`` is enabled.
    """
    paths = [
        row.file_path
        for row in list_files(spark, folder, "*.csv").select("file_path").collect()
    ]
    if not paths:
        raise FileNotFoundError(f"{folder} holds no CSV file.")
    paths_by_header: dict[str, list[str]] = {}
    for path, header_line in zip(
        paths, map_concurrently(spark, lambda path: first_line(spark, path), paths)
    ):
        paths_by_header.setdefault(header_line.removeprefix("\ufeff"), []).append(path)

    def scan_files(header_line: str, group_paths: list[str]) -> DataFrame:
        header = next(csv.reader([header_line]), [])
        schema = ", ".join(
            [*(f"_c{index} string" for index in range(len(header))), "line string"]
        )
        reader = spark.read.options(
            header=True,
            escape='"',
            multiLine=multi_line,
            maxColumns=len(header) + _SPARE_FIELDS,
            columnNameOfCorruptRecord="line",
        )
        try:
            columns = select_columns(header)
        except SchemaError as error:
            raise SchemaError(f"{group_paths[0]} {error}") from None
        return reader.csv(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in group_paths], schema
        ).select(
            *line_origin(),
            "line",
            *(
                (F.lit(None).cast("string") if value is None else value).alias(name)
                for name, value in columns.items()
            ),
        )

    # Disable column pruning: Spark only detects a field count mismatch when it parses every field.
    with with_setting(spark, "spark.sql.csv.parser.columnPruning.enabled", "false"):
        lines = materialize(
            reduce(
                DataFrame.unionByName,
                (scan_files(*group) for group in paths_by_header.items()),
            )
        )
    id_offsets = with_id_offset(summarize_splits(lines)).select(*SPLIT_KEY, "id_shift")
    valid_lines = join_lookup(
        lines.where(F.col("line").isNull()), id_offsets, SPLIT_KEY
    )
    malformed = lines.dropna(subset="line").select(
        "file_path", "line", F.lit("wrong number of fields").alias("reason")
    )
    return IngestResult(
        valid_lines.withColumn("line_id", F.col("position") + F.col("id_shift")),
        malformed.unionByName(reject_by_extension(spark, folder, ".csv")),
    )


def article_files(
    spark: SparkSession,
    folder: str,
    field_map: FieldMap | None = None,
    multi_line: bool = True,
) -> IngestResult:
    """Read the scraper's CSV files as the ``scraped_articles`` table. Columns missing from a file are null.

    ``field_map`` overrides entries in :data:`SCRAPER_HEADERS`. If no field contains a line break, disable
    ``multi_line`` so that large files can be split across tasks.
    """
    headers = resolve_headers(
        {field: [name] for field, name in SCRAPER_HEADERS.items()}, field_map
    )
    lines, rejected = _read_csv_lines(
        spark,
        folder,
        lambda header: {
            field: _find_column(header, *names) for field, names in headers.items()
        },
        multi_line,
    )
    return IngestResult(
        cast_to_table_schema(
            lines.withColumnRenamed("line_id", "scrape_id"), "scraped_articles"
        ),
        rejected,
    )


def _assemble_vector(header: Header, prefix: str) -> Column | None:
    """Combine the ``<prefix><n>`` columns into a float array ordered by ``n``, or return None if there are none."""
    matches = (re.fullmatch(rf"{re.escape(prefix)}([0-9]+)", name) for name in header)
    dimensions = sorted(
        (int(match[1]), index) for index, match in enumerate(matches) if match
    )
    for expected, (actual, index) in enumerate(dimensions, 1):
        if actual != expected:
            raise SchemaError(
                f"has {header[index]} where {prefix}{expected} is due; number them from 1 without gaps."
            )
    cast_exprs = ", ".join(f"try_cast(_c{index} AS float)" for _, index in dimensions)
    return F.expr(f"array({cast_exprs})") if dimensions else None


def _read_encoding_lines(
    spark: SparkSession, folder: str, prefix: str, logit_prefix: str, multi_line: bool
) -> IngestResult:
    """Read the rows for :func:`encoding_files`, with each embedding's ``width`` and null count (``n_missing``)."""

    def select_columns(header: Header) -> dict[str, Column | None]:
        embedding = _assemble_vector(header, prefix)
        logits = _assemble_vector(header, logit_prefix)
        raw_id = _find_column(header, "scrape_id")
        if embedding is None:
            raise SchemaError(f"has no column {prefix}1.")
        logits = F.lit(None).cast("array<float>") if logits is None else logits
        return {
            "has_id": F.lit(raw_id is not None),
            "own_id": raw_id,
            "embedding": embedding,
            "logits": logits,
        }

    def count_non_null(vector_col: str) -> Column:
        return F.array_size(F.array_compact(vector_col))

    lines, rejected = _read_csv_lines(spark, folder, select_columns, multi_line)
    scrape_id = F.when(F.col("has_id"), F.col("own_id").try_cast("bigint")).otherwise(
        F.col("line_id")
    )
    rows = lines.where(scrape_id.isNotNull()).select(
        scrape_id.alias("scrape_id"),
        F.array_size("embedding").alias("width"),
        *(
            F.when(count_non_null(name) > 0, F.col(name)).alias(name)
            for name in ("embedding", "logits")
        ),
        (F.array_size("embedding") - count_non_null("embedding")).alias("n_missing"),
    )
    invalid_id_rows = lines.where(scrape_id.isNull()).select(
        "file_path", "own_id", F.lit("invalid scrape_id")
    )
    return IngestResult(rows, rejected.union(invalid_id_rows))


def encoding_files(
    spark: SparkSession,
    folder: str,
    prefix: str = "emb_",
    logit_prefix: str = "logit_",
    multi_line: bool = True,
) -> IngestResult:
    """Read CSV files with one column per dimension, starting at ``<prefix>1``, as the ``article_encodings`` table.

    Any number of dimension columns may appear in any order, but there must be at least one and no gaps in their
    numbering. Empty cells and entirely empty vectors become null. Files without a ``scrape_id`` column get the same
    IDs that :func:`article_files` would assign.
    """
    rows, rejected = _read_encoding_lines(
        spark, folder, prefix, logit_prefix, multi_line
    )
    return IngestResult(cast_to_table_schema(rows, "article_encodings"), rejected)


def import_encodings(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    prefix: str = "emb_",
    logit_prefix: str = "logit_",
) -> DataFrame:
    """Write the result of :func:`encoding_files` to ``data_dir``, overwriting any existing table.

    Returns each record's embedding with its ``width`` and ``n_missing``, the count of empty or non-numeric cells.
    """
    rows, rejected = _read_encoding_lines(
        spark, folder, prefix, logit_prefix, multi_line=True
    )
    IngestResult(cast_to_table_schema(rows, "article_encodings"), rejected).store(
        Outputs(spark, data_dir), "article_encodings"
    )
    return rows.drop("logits")


def _parse_records(path: str, content: bytes) -> Iterator[dict]:
    header, *lines = [
        *csv.reader(
            io.StringIO(content.decode("utf-8-sig", errors="replace"), newline="")
        )
    ] or [[]]
    for row_no, values in enumerate(lines or [[]], 1):
        cells = [
            (name, value or None)
            for name, value in zip_longest(header[: len(values)], values)
        ]
        yield {"file_path": path, "row_no": row_no, "cells": cells}


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    files = (
        file for batch in batches for file in zip(batch["file_path"], batch["content"])
    )
    records = (
        record
        for path, content in files
        for record in _parse_records(path.as_py(), content.as_py())
    )
    while rows := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _ROW)


def speech_files(spark: SparkSession, folder: str) -> IngestResult:
    """Read CSV files as the ``speech_rows`` table, pairing each cell with its header name. Nothing is rejected.

    Empty cells are null, and cells beyond the header's width have a null name. A non-CSV file yields one row without
    cells so that the speech jobs report it. Each file holds one speech, has its own header, and is parsed by one task.
    """
    parsed = list_files(spark, folder, "*.csv").mapInArrow(
        _parse_files, SCHEMAS["speech_rows"]
    )
    unsupported = reject_by_extension(spark, folder, ".csv").select(
        "file_path", F.lit(1).alias("row_no")
    )
    return IngestResult(
        parsed.unionByName(unsupported, allowMissingColumns=True),
        create_empty_df(spark, REJECTED_SCHEMA),
    )


def _read_payloads(
    spark: SparkSession,
    folder: str,
    extension: str,
    table: str,
    extra_columns: Mapping[str, Column],
) -> IngestResult:
    """Read each file's text and UTC modification time, assigning IDs in order of that time and then path."""
    modified_at = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("modificationTime"),
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
    )
    files = list_files(spark, folder, f"*{extension}").select(
        "file_path",
        modified_at.alias("fetched_at"),
        F.col("content").cast("string").alias("payload"),
    )
    numbered = number_rows(
        files, ["fetched_at", "file_path"], StructType.fromDDL(SCHEMAS[table]).names[0]
    )
    return IngestResult(
        cast_to_table_schema(numbered.withColumns(extra_columns), table),
        reject_by_extension(spark, folder, extension),
    )


def download_files(spark: SparkSession, folder: str) -> IngestResult:
    """Recursively read vendor responses saved as ``<symbol>.csv`` as the ``price_downloads`` table."""
    return _read_payloads(
        spark,
        folder,
        ".csv",
        "price_downloads",
        {"symbol": extract_from_file_name(r"^(.*)\.csv$")},
    )


def response_files(spark: SparkSession, folder: str) -> IngestResult:
    """Read JSON search responses as the ``news_responses`` table. File names start with the language code."""
    extra_columns = {
        "lang": extract_from_file_name("^([a-z]*)"),
        "status_code": F.lit(200),
    }
    return _read_payloads(spark, folder, ".json", "news_responses", extra_columns)


READERS = {
    "scraped_articles": article_files,
    "article_encodings": encoding_files,
    "company_bars": bar_files,
    "daily_quotes": quote_files,
    "fund_bars": fund_files,
    "price_downloads": download_files,
    "news_responses": response_files,
    "speech_rows": speech_files,
}
