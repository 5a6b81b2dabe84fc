"""Parsing and bucketing of timezone-naive timestamps. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column

BLOCK_HOURS = 4

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def seconds_of_day(time_str: ColumnOrName) -> Column:
    """Convert an ``HH:mm:ss`` string to seconds since midnight, or null if it is invalid."""
    time_str = as_column(time_str)
    hours, minutes, seconds = (
        F.substring(time_str, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        time_str.rlike(rf"\A{_TIME_PATTERN}\z"), hours * 3600 + minutes * 60 + seconds
    )


def add_seconds_to_date(date: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the timestamp ``seconds`` after midnight on ``date``."""
    return F.timestamp_add(
        "SECOND", seconds, as_column(date).try_cast("date").cast("timestamp_ntz")
    )


def publish_timestamp(
    date: ColumnOrName, time_str: ColumnOrName | None = None
) -> Column:
    """Combine a date and an ``HH:mm:ss`` string (midnight if omitted). Returns null if either is null or invalid."""
    return add_seconds_to_date(
        date, F.lit(0) if time_str is None else seconds_of_day(time_str)
    )


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null. Any trailing UTC offset is ignored."""
    return F.regexp_extract(text, rf"\A{_DATE_PATTERN} {_TIME_PATTERN}", 0).try_cast(
        "timestamp_ntz"
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format ``2024-03-01T09:30:00Z``, or return null."""
    return F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})Z\z", 1
    ).try_cast("timestamp_ntz")


def utc_to_local_timestamp(utc_timestamp: ColumnOrName, timezone: str) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``, for aligning news with a local market."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_timestamp)


def minute_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the minute."""
    return add_seconds_to_date(
        timestamp, F.hour(timestamp) * 3600 + F.minute(timestamp) * 60
    )


def block_of_day(timestamp: ColumnOrName, hours: int = BLOCK_HOURS) -> Column:
    """Return the zero-based index of the timestamp's block within its day. Blocks are left-closed intervals."""
    if hours < 1 or 24 % hours:
        raise ValueError(f"Blocks of {hours} hours do not divide a day.")
    return (F.hour(timestamp) / hours).cast("int")


def block_start(timestamp: ColumnOrName, hours: int = BLOCK_HOURS) -> Column:
    """Return the start of the block containing the timestamp."""
    return add_seconds_to_date(
        timestamp, block_of_day(timestamp, hours) * (hours * 3600)
    )


def interval_label(timestamp: ColumnOrName, hours: int = BLOCK_HOURS) -> Column:
    """Return the block's label, from ``00:00–04:00`` to ``20:00–00:00`` (with an en dash)."""
    labels = [
        f"{start:02d}:00–{(start + hours) % 24:02d}:00" for start in range(0, 24, hours)
    ]
    return F.get(F.lit(labels), block_of_day(timestamp, hours))


def time_block(timestamp: ColumnOrName, hours: int = BLOCK_HOURS) -> Column:
    """Return a human-readable block key: the ISO date and interval label, separated by a space."""
    return F.concat(
        as_column(timestamp).cast("date").cast("string"),
        F.lit(" "),
        interval_label(timestamp, hours),
    )


def parse_time_block(key: ColumnOrName) -> Column:
    """Parse a :func:`time_block` key into a struct of ``block_date`` and ``interval_label``."""
    parts = F.split(key, " ", 2)
    return F.struct(
        F.get(parts, 0).try_cast("date").alias("block_date"),
        F.get(parts, 1).alias("interval_label"),
    )
