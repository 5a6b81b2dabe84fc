"""Parse raw hourly-bar vendor responses line by line, so that a malformed download or line never fails the load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.numbers import finite
from tickerpress.functions.times import parse_timestamp_ntz
from tickerpress.operators.bars import OHLCV, PRICES

# Maps each vendor's header line to the order of the fields after the timestamp.
VENDOR_LAYOUTS = {
    "date,1. open,2. high,3. low,4. close,5. volume": OHLCV,
    "Datetime,Close,High,Low,Open,Volume": (
        "close_price",
        "high_price",
        "low_price",
        "open_price",
        "volume",
    ),
}

_DOWNLOAD_COLUMNS = ("download_id", "symbol", "fetched_at")


def _header() -> Column:
    """Extract the first non-empty line of the payload."""
    return F.regexp_extract("payload", r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)


def _parse_field(name: str, pattern: str, data_type: str) -> Column:
    """Extract and cast a field by its position in the vendor layout. Returns null unless it fully matches ``pattern``."""
    positions = F.lit([fields.index(name) + 1 for fields in VENDOR_LAYOUTS.values()])
    raw_value = F.get("fields", F.element_at(positions, F.col("layout")))
    return F.when(raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type))


def parse_download_lines(downloads: DataFrame) -> DataFrame:
    """Parse valid downloads into one row per data line. Each failed download yields one row with a null ``line_no``.

    ``reason`` holds the rejection reason and is null for valid rows. The raw text is kept only for rejected lines.
    """
    layout_index = F.array_position(F.lit(list(VENDOR_LAYOUTS)), F.col("header")).cast(
        "int"
    )
    download_error = (
        F.when(F.col("payload").isNull(), "no payload")
        .when(F.col("header") == "", "empty payload")
        .when(layout_index == 0, "unknown header")
    )
    lines = F.when(
        F.col("failure").isNull(), F.array_remove(F.split("payload", r"\r?\n"), "")
    )
    exploded = (
        downloads.withColumn("header", _header())
        .withColumns(
            {"layout": F.nullif(layout_index, F.lit(0)), "failure": download_error}
        )
        .select(
            *_DOWNLOAD_COLUMNS,
            "layout",
            "failure",
            F.posexplode_outer(lines).alias("line_no", "line"),
        )
        .where(~F.col("line_no").eqNullSafe(0))
        .withColumns(
            {"fields": F.split("line", ","), "bar_time": parse_timestamp_ntz("line")}
        )
    )
    line_error = F.when(
        F.size("fields") != len(OHLCV) + 1, "wrong number of fields"
    ).when(F.col("bar_time").isNull(), "invalid time")
    return exploded.select(
        *_DOWNLOAD_COLUMNS,
        "line_no",
        F.when(line_error.isNotNull(), F.col("line")).alias("line"),
        "bar_time",
        *(
            finite(_parse_field(name, r"-?[0-9]+(?:\.[0-9]+)?", "double")).alias(name)
            for name in PRICES
        ),
        _parse_field("volume", "-?[0-9]+", "bigint").alias("volume"),
        F.coalesce("failure", line_error).alias("reason"),
    )


def failed_downloads(lines: DataFrame) -> DataFrame:
    """Return the downloads that :func:`parse_download_lines` rejected entirely, with their symbol and reason."""
    return lines.where(F.col("line_no").isNull()).select(*_DOWNLOAD_COLUMNS, "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_download_lines` rejected, with their raw text and reason."""
    return lines.dropna(subset="line").select(
        "download_id", "symbol", "line_no", "line", "reason"
    )


def get_latest_valid_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate valid bars by symbol and time, taking all values from the last line of the latest download."""
    return (
        lines.where(F.col("reason").isNull())
        .groupBy("symbol", "bar_time")
        .agg(F.max(F.struct("download_id", "line_no", *OHLCV)).alias("latest"))
        .select(
            "symbol",
            "bar_time",
            *(f"latest.{name}" for name in (*OHLCV, "download_id")),
        )
    )
