"""Ingest vendor price files with mixed layouts into the intraday, daily and fund tables.

All files share one text scan, which splits large files across tasks. Headers are matched against the field map with
column expressions, so the query plan does not depend on the number of files or layouts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpress.concurrency import map_concurrently
from tickerpress.functions.numbers import finite
from tickerpress.functions.times import utc_to_local_timestamp, parse_timestamp_ntz
from tickerpress.operators.bars import OHLCV, PRICES
from tickerpress.operators.joins import Lookup
from tickerpress.operators.reshape import union_tables
from tickerpress.scratch import materialize
from tickerpress.sources.files import is_committed
from tickerpress.sources.lines import (
    SPLIT_KEY,
    FieldMap,
    IngestResult,
    cast_to_table_schema,
    extract_from_file_name,
    line_origin,
    resolve_headers,
    reject_by_extension,
    percent_decode,
    plain_name,
    plain_names,
    summarize_splits,
    as_rejected_files,
    with_id_offset,
)
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import SchemaError

# Candidate vendor header names for each column, in order of preference.
PRICE_HEADERS = {
    "symbol": ("Symbol", "Ticker"),
    "time": ("Local Date", "Datetime", "Timestamp", "Date"),
    **dict(zip(OHLCV, (("Open",), ("High",), ("Low",), ("Close",), ("Volume",)))),
}

_REQUIRED_FIELDS = ("time", "close_price")

# The partition value that Spark and Hive write for an empty string.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',((?:"[^"]*+")++(?=,|\z)|[^,]*+)')
    )
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _path_symbol() -> Column:
    """Extract the symbol from a ``symbol=...`` partition directory, or else the uppercased file name minus its suffix."""
    partition_value = F.regexp_extract("file_path", r"(?s).*/symbol=([^/]+)/", 1)
    return (
        F.when(
            partition_value == "",
            F.upper(extract_from_file_name(r"^(.*?)(?:_cleaned)?\.csv$")),
        )
        .when(partition_value == _EMPTY_PARTITION, "")
        .otherwise(percent_decode(partition_value))
    )


def _resolve_layouts(lines: DataFrame, field_map: FieldMap | None) -> Lookup:
    """Build a per-split lookup of field positions (``places``), missing fields (``lacking``) and line number offsets."""

    def find_position(names: Sequence[str]) -> Column:
        return F.coalesce(
            *(
                F.nullifzero(F.array_position("header", plain_name(name)))
                for name in names
            )
        ).cast("int")

    positions = [
        find_position(names).alias(field)
        for field, names in resolve_headers(PRICE_HEADERS, field_map).items()
    ]
    required_fields = dict.fromkeys([*_REQUIRED_FIELDS, *(field_map or ())])
    missing_fields = F.concat_ws(
        " and ",
        *(F.when(F.col("places")[field].isNull(), field) for field in required_fields),
    )

    file_window = Window.partitionBy("path_symbol", "file_path").orderBy("split_start")
    symbol_window = Window.partitionBy("path_symbol").orderBy(*SPLIT_KEY)
    splits = (
        summarize_splits(lines, F.min_by("line", "position").alias("first_line"))
        .withColumn("path_symbol", _path_symbol())
        .repartition("path_symbol")
        .withColumn("first_line", F.first("first_line").over(file_window))
        .withColumn(
            "n_lines",
            F.col("n_lines") - (F.row_number().over(file_window) == 1).cast("int"),
        )
        .withColumn("data_start", F.col("last_position") - F.col("n_lines") + 1)
        .withColumn(
            "line_shift", F.sum("n_lines").over(symbol_window) - F.col("last_position")
        )
    )
    layouts = (
        with_id_offset(splits)
        .withColumn("header", plain_names(_split_fields(F.col("first_line"))))
        .withColumns({"places": F.struct(*positions), "n_fields": F.size("header")})
        .withColumn("lacking", missing_fields)
        .select(
            *SPLIT_KEY,
            "path_symbol",
            "data_start",
            "id_shift",
            "line_shift",
            "places",
            "n_fields",
            "lacking",
        )
    )
    error_message = F.concat_ws(" has no header for ", "file_path", "lacking")
    return Lookup(
        layouts,
        SPLIT_KEY,
        usable=F.count_if(F.col("lacking") == ""),
        complaint=F.min(error_message),
    )


def read_price_lines(
    spark: SparkSession,
    folder: str,
    bar_time: Column,
    field_map: FieldMap | None = None,
) -> IngestResult:
    """Recursively read the price files in a directory. ``bar_time`` is an expression over the raw ``time`` column.

    ``field_map`` overrides entries in :data:`PRICE_HEADERS`. A file is rejected if it is missing the time, close or a
    mapped column. A line is rejected if it has an invalid time or the wrong number of fields. Rejections raise an error
    only when no file is usable, so that a bad mapping cannot overwrite a table with an empty one. Non-finite prices
    become null.

    The symbol comes from its column, falling back to a partition directory like ``symbol=BRK.A``, then to a file name
    like ``brk.a.csv`` or ``brk.a_cleaned.csv``. ``line_id`` numbers all lines in path and line order, and ``line_no``
    numbers them per path-derived symbol. Both count rejected lines, but not headers or empty lines.
    """
    raw_lines = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).text(folder)
    lines = materialize(
        raw_lines.where(F.col("value") != "").select(
            *line_origin(), F.col("value").alias("line")
        )
    )
    layouts = _resolve_layouts(lines, field_map)
    if layouts.is_empty and not is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} holds no CSV file.")
    if not layouts.is_empty and not layouts.measured["usable"]:
        raise SchemaError(
            f"{layouts.measured['complaint']}, and no other file is usable; check the field map."
        )

    raw_values = {
        field: F.try_element_at("cells", F.col("places")[field])
        for field in PRICE_HEADERS
    }
    field_count_error = F.when(
        F.size("cells") != F.col("n_fields"), "wrong number of fields"
    )
    parsed = (
        layouts.join_to(lines)
        .where((F.col("lacking") == "") & (F.col("position") >= F.col("data_start")))
        .withColumn("cells", _split_fields(F.col("line")))
        .withColumn("time", raw_values["time"])
        .withColumn("bar_time", bar_time)
        .withColumn(
            "reason", field_count_error.when(F.col("bar_time").isNull(), "invalid time")
        )
    )
    records = parsed.select(
        (F.col("position") + F.col("id_shift")).alias("line_id"),
        F.coalesce(F.nullif(raw_values["symbol"], F.lit("")), "path_symbol").alias(
            "symbol"
        ),
        (F.col("position") + F.col("line_shift")).alias("line_no"),
        "bar_time",
        *(finite(raw_values[name].try_cast("double")).alias(name) for name in PRICES),
        raw_values["volume"]
        .try_cast("decimal(25, 6)")
        .try_cast("bigint")
        .alias("volume"),
        F.when(
            F.col("reason").isNotNull(), F.struct("file_path", "line", "reason")
        ).alias("fault"),
    )
    records = materialize(records)
    invalid_layouts = layouts.table.where(F.col("lacking") != "")
    rejected = (
        records.dropna(subset="fault")
        .select("fault.*")
        .unionByName(
            as_rejected_files(
                invalid_layouts, F.concat(F.lit("no header for "), "lacking")
            ).distinct()
        )
        .unionByName(reject_by_extension(spark, folder, ".csv"))
    )
    return IngestResult(records.where(F.col("fault").isNull()).drop("fault"), rejected)


def _parse_local_time() -> Column:
    """Parse ``time`` as a local timestamp, ignoring any time zone offset."""
    return F.regexp_extract("time", r"^\d{4}-\d\d-\d\d(?:[ T][\d:.]+)?", 0).try_cast(
        "timestamp_ntz"
    )


def _parse_local_date() -> Column:
    return _parse_local_time().cast("date").cast("timestamp_ntz")


def _to_price_table(lines: IngestResult, table: str) -> IngestResult:
    """Cast parsed lines to a price table's schema, mapping the ID and time to that table's column names."""
    aliases = {
        "bar_id": "line_id",
        "quote_id": "line_id",
        "quote_time": "bar_time",
        "local_date": "bar_time",
    }
    rows = lines.rows.withColumns(
        {name: F.col(source) for name, source in aliases.items()}
    )
    return IngestResult(cast_to_table_schema(rows, table), lines.rejected)


def bar_files(
    spark: SparkSession,
    folder: str,
    field_map: FieldMap | None = None,
    zone: str | None = None,
) -> IngestResult:
    """Read price files as the ``company_bars`` table. Later records, in path and line order, correct earlier ones.

    If the vendor's timestamps are in UTC, pass the market's time zone as ``zone`` to convert them to local time.
    """
    bar_time = (
        utc_to_local_timestamp(_parse_local_time(), zone)
        if zone
        else _parse_local_time()
    )
    return _to_price_table(
        read_price_lines(spark, folder, bar_time, field_map), "company_bars"
    )


def quote_files(
    spark: SparkSession, folder: str, field_map: FieldMap | None = None
) -> IngestResult:
    """Read adjusted daily price files as the ``daily_quotes`` table. Dates without a time default to midnight."""
    return _to_price_table(
        read_price_lines(spark, folder, _parse_local_time(), field_map), "daily_quotes"
    )


def fund_files(
    spark: SparkSession, folder: str, field_map: FieldMap | None = None
) -> IngestResult:
    """Read price files as the ``fund_bars`` table. Lines are assumed to be ordered within each date."""
    return _to_price_table(
        read_price_lines(spark, folder, _parse_local_date(), field_map), "fund_bars"
    )


def import_price_feeds(
    spark: SparkSession,
    folders: Mapping[str, str],
    data_dir: str,
    field_maps: Mapping[str, FieldMap] | None = None,
) -> DataFrame:
    """Import any of ``company_bars``, ``daily_quotes`` and ``fund_bars`` from their directories into ``data_dir``.

    Each table is overwritten, and its rejected files and lines are written alongside it. Bar timestamps keep fractional
    seconds, quote timestamps must start with ``yyyy-MM-dd HH:mm:ss``, and fund timestamps are truncated to midnight.
    Returns every accepted line with its ``feed`` and ``line_no``, for reconciliation against the source files.
    """
    time_exprs = {
        "company_bars": _parse_local_time(),
        "daily_quotes": parse_timestamp_ntz("time"),
        "fund_bars": _parse_local_date(),
    }
    if unknown := {*folders, *(field_maps or ())} - time_exprs.keys():
        raise ValueError(
            f"{min(unknown)} is not a price table; those are {', '.join(time_exprs)}."
        )

    def import_feed(feed: str) -> DataFrame:
        lines = read_price_lines(
            spark, folders[feed], time_exprs[feed], (field_maps or {}).get(feed)
        )
        _to_price_table(lines, feed).store(Outputs(spark, data_dir), feed)
        return lines.rows.drop("line_id")

    return union_tables(
        dict(zip(folders, map_concurrently(spark, import_feed, folders))), "feed"
    )
