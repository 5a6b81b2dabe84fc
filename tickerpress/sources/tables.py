"""Input table schemas and readers that validate against them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpress.operators.joins import Lookup
from tickerpress.operators.symbols import Symbols

_OHLCV_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"

SCHEMAS = {
    "scraped_articles": (
        "scrape_id bigint, publish_date date, publish_time string, article_title string, "
        "article_text string, body_partial string, source_title string, sentiment double"
    ),
    "article_encodings": "scrape_id bigint, embedding array<float>, logits array<float>",
    "company_bars": f"bar_id bigint, symbol string, bar_time timestamp_ntz, {_OHLCV_SCHEMA}",
    "price_downloads": "download_id bigint, symbol string, fetched_at timestamp_ntz, payload string",
    "daily_quotes": f"quote_id bigint, symbol string, quote_time string, {_OHLCV_SCHEMA}",
    "fund_bars": f"line_id bigint, symbol string, local_date date, {_OHLCV_SCHEMA}",
    "news_responses": "response_id bigint, lang string, fetched_at timestamp_ntz, status_code int, payload string",
    "speech_rows": "file_path string, row_no bigint, cells array<struct<col_name: string, cell_text: string>>",
    "tracked_symbols": "symbol string, kind string, display_name string",
    "stop_words": "word string",
    "search_phrases": "lang string, phrase_group string, phrase string",
}

# (actual, expected) type pairs that the Parquet reader can convert losslessly.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise a :class:`SchemaError` listing all missing columns, if there are any."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"{source} lacks the column(s) {', '.join(missing_columns)}; it has {', '.join(df.columns)}."
        )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with schema validation. Fail on missing columns, which Spark would otherwise fill with nulls."""
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, read_schema.names, path)
    for field in read_schema:
        actual_type = raw_df.schema[field.name].dataType.simpleString()
        expected_type = field.dataType.simpleString()
        if (
            actual_type != expected_type
            and (actual_type, expected_type) not in _COMPATIBLE_TYPES
        ):
            raise SchemaError(
                f"{path} holds {field.name} as {actual_type}, not as {expected_type}."
            )
    return spark.read.schema(read_schema).parquet(path)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which can be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table and validate it against its declared schema."""
    return read_parquet(
        spark, get_table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _load_tracked_symbols(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return load_table(spark, data_dir, "tracked_symbols").where(F.col("kind") == kind)


def load_symbol_display_names(
    spark: SparkSession, data_dir: str, kind: str
) -> dict[str, str]:
    """Map tracked symbols of the given kind to display names, sorted by symbol, for tables with per-symbol columns."""
    return dict(
        sorted(
            _load_tracked_symbols(spark, data_dir, kind)
            .select("symbol", "display_name")
            .collect()
        )
    )


def tracked_companies(spark: SparkSession, data_dir: str) -> Symbols:
    """Load the symbols of the tracked companies."""
    return Symbols(_load_tracked_symbols(spark, data_dir, "company"))


def stop_list(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the stop word lookup used by text jobs."""
    return Lookup(load_table(spark, data_dir, "stop_words"), ["word"])
