"""Read sentiment files from different tools, detecting the date and score columns by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerpress.functions.columns import named
from tickerpress.operators.reshape import union_tables
from tickerpress.operators.sentiment import daily_statistics
from tickerpress.sources.files import read_csv
from tickerpress.sources.tables import SchemaError


def resolve_columns(header: Sequence[str], source: str = "The file") -> tuple[str, str]:
    """Return the names of the date and score columns.

    The date is ``Publish date`` if present, otherwise the first name containing "date"; the score is the first name
    containing "sentiment". Substring matching is case-insensitive.
    """

    def find_column(keyword: str) -> str:
        for name in header:
            if keyword in name.lower():
                return name
        raise SchemaError(
            f"{source} has no {keyword} column; it is headed {list(header)}."
        )

    date_column = "Publish date" if "Publish date" in header else find_column("date")
    return date_column, find_column("sentiment")


def read_sentiment_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``publish_date`` and ``sentiment`` from CSV with a header row. Unparseable values become null."""
    raw_df = read_csv(spark, path)
    date_column, score_column = resolve_columns(raw_df.columns, path)
    return raw_df.select(
        named(date_column).try_cast("date").alias("publish_date"),
        named(score_column).try_cast("double").alias("sentiment"),
    )


def daily_sentiment_by_file(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Compute daily sentiment statistics per file, using each file's key in ``paths`` as its ``file_tag``."""
    scores = union_tables(
        {tag: read_sentiment_file(spark, path) for tag, path in paths.items()},
        "file_tag",
    )
    return daily_statistics(scores, by=["file_tag"])
