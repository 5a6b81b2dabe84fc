"""Helpers for referencing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
