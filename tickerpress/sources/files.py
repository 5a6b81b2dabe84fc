"""Read and write Parquet and CSV tables. CSV has a header row and round-trips, including multi-line text and nulls."""

import uuid
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerpress.session import with_setting
from tickerpress.sources import filesystem
from tickerpress.sources.tables import SchemaError, read_parquet

_CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": {
        **_CSV_DIALECT,
        "header": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at the path has a ``_SUCCESS`` commit marker."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **options: str,
) -> None:
    """Write a table, creating its directory and overwriting any existing table.

    Raises ``FileExistsError`` if the directory is non-empty and is not a table written by Spark. ``partition_by`` names
    the partition column. Column names may differ only by case, which can happen when they are derived from symbols.
    """
    spark = df.sparkSession
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(_WRITE_OPTIONS)}."
        )
    if filesystem.any_match(spark, path, "*") and not filesystem.any_match(
        spark, path, "{_SUCCESS,_temporary,part-*}"
    ):
        raise FileExistsError(
            f"{path} holds something other than a written table; choose another path."
        )
    case_sensitive = len({name.lower() for name in df.columns}) < len(df.columns)
    with (
        with_setting(spark, "spark.sql.caseSensitive", "true")
        if case_sensitive
        else nullcontext()
    ):
        df.write.save(
            path,
            file_format,
            "overwrite",
            partition_by,
            **_WRITE_OPTIONS[file_format],
            **options,
        )


def _detect_csv_layout(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the header and line separator (LF or CRLF) of the first file."""
    first_row = spark.read.options(**_CSV_DIALECT, multiLine=True).csv(path).head()
    names = [name or "" for name in first_row or ()]
    if names and names[-1].endswith("\r"):
        return [*names[:-1], names[-1][:-1]], "\r\n"
    return names, "\n"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header row, which must match the schema. Without a schema, every column is a string.

    An empty field is read as null and a quoted empty field as the empty string. A value that cannot be parsed as its
    declared type fails the read.
    """
    header, line_sep = _detect_csv_layout(spark, path)
    if schema is None:
        schema = StructType()
        for name in header:
            schema.add(name, "string")
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if header != schema.names:
        raise SchemaError(f"{path} is headed {header}, not {schema.names}.")
    options = {
        **_CSV_DIALECT,
        "lineSep": line_sep,
        "header": "true",
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # The default is the NUL character, which would be stripped from string values.
        "charToEscapeQuoteEscaping": '"',
        # Use a random sentinel: Spark reads matching values as null, so the default would turn empty strings into nulls.
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a Parquet table or a CSV table with a header row, raising a descriptive error on a schema mismatch."""
    readers = {"parquet": read_parquet, "csv": read_csv}
    if file_format not in readers:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(readers)}."
        )
    return readers[file_format](spark, path, schema)
