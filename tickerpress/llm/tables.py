"""Corpus table schemas and loaders, and column helpers shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickerpress.functions.columns import named
from tickerpress.sources.tables import require_columns, get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def _cast_to_schema(
    df: DataFrame, table_name: str, schema: str, columns: Sequence[str] = ()
) -> DataFrame:
    fields = StructType.fromDDL(schema)
    selected_columns = columns or fields.names
    require_columns(df, selected_columns, table_name)
    return df.select(
        *(F.col(column).cast(fields[column].dataType) for column in selected_columns)
    )


def as_documents(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns of the documents schema (all by default) and cast them to their declared types."""
    return _cast_to_schema(df, "documents", DOCUMENTS_SCHEMA, columns)


def load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the documents table from ``data_dir``; see :func:`as_documents`."""
    return as_documents(
        spark.read.parquet(get_table_path(data_dir, "documents")), *columns
    )


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels (1 for good, 0 for junk), which cover a subset of the documents."""
    return _cast_to_schema(
        spark.read.parquet(get_table_path(data_dir, "labels")), "labels", LABELS_SCHEMA
    )


def sanitize_text(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(text_col)), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def constant(value: list, data_type: ArrayType | str) -> Column:
    """Encode a list as a single literal, avoiding the planning cost of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame in the JVM, so that reading it does not start a Python worker."""
    row_type = StructType.fromDDL(schema)
    values = constant(
        [dict(zip(row_type.names, row)) for row in rows], ArrayType(row_type)
    )
    return spark.range(1, numPartitions=1).select(F.inline(values))
