"""Filters and cross joins against a set of ticker symbols of any size."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.operators.joins import Lookup

# Inline up to this many symbols as literals so filters are pushed down to the Parquet scan. Larger sets use a join.
MAX_CONSTANTS = 1000


def _symbol_array(symbols: Iterable[str]) -> Column:
    return F.lit(list(symbols)).cast("array<string>")


class Symbols:
    """The distinct values of a table's ``symbol`` column. The symbol count affects query plans, but not results."""

    def __init__(self, table: DataFrame):
        self.table = table.select("symbol")
        first_symbols = sorted(row.symbol for row in self.table.take(MAX_CONSTANTS + 1))
        self.are_few = len(first_symbols) <= MAX_CONSTANTS
        self._constants = first_symbols if self.are_few else None

    @classmethod
    def of(cls, spark: SparkSession, symbols: Iterable[str]) -> "Symbols":
        return cls(
            spark.range(1, numPartitions=1).select(
                F.explode(_symbol_array(symbols)).alias("symbol")
            )
        )

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.table, ["symbol"], symbols=F.count("*"))

    def names(self) -> list[str]:
        """Return the sorted symbols, for building wide tables with per-symbol columns."""
        return (
            self._constants
            if self.are_few
            else sorted(row.symbol for row in self.table.collect())
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``symbol`` is in this set."""
        if self.are_few:
            return df.where(F.col("symbol").isin(self._constants))
        return self._lookup.join_to(df, "left_semi").select(*df.columns)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with the symbols, adding ``symbol`` as the first column."""
        if self.are_few:
            return df.select(
                F.explode(_symbol_array(self._constants)).alias("symbol"), "*"
            )
        n_buckets = -(-self._lookup.measured["symbols"] // MAX_CONSTANTS)
        bucketed_symbols = Lookup(
            self.table.withColumn("_part", F.pmod(F.hash("symbol"), n_buckets)),
            ["_part"],
        )
        replicated = df.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        return bucketed_symbols.join_to(replicated).select("symbol", *df.columns)
