"""Intraday bars for all symbols, with corrections applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.numbers import bar_return
from tickerpress.operators.bars import OHLCV, block_bars, current_bars, minute_bars
from tickerpress.operators.features import rolling_bar_features
from tickerpress.operators.joins import Lookup
from tickerpress.operators.ordering import number_rows
from tickerpress.operators.panels import build_returns_lookup
from tickerpress.operators.symbols import Symbols
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table, tracked_companies


def load_bars(
    spark: SparkSession, data_dir: str, symbols: Symbols | None = None
) -> DataFrame:
    """Load the latest version of each bar, optionally filtered to the given symbols."""
    bars = load_table(spark, data_dir, "company_bars")
    return current_bars(bars if symbols is None else symbols.keep(bars))


def load_company_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each bar for the tracked companies."""
    return load_bars(spark, data_dir, tracked_companies(spark, data_dir))


def load_block_returns(spark: SparkSession, data_dir: str) -> Lookup:
    """Load a lookup of the tracked companies' non-null 4-hour returns."""
    return build_returns_lookup(
        block_bars(load_company_bars(spark, data_dir)), "block_start"
    )


def load_minute_returns(spark: SparkSession, data_dir: str) -> Lookup:
    """Load a lookup of the tracked companies' non-null one-minute returns."""
    return build_returns_lookup(
        minute_bars(load_company_bars(spark, data_dir)), "minute_start"
    )


def bars_resample_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's bars to 4-hour bars with open-to-close returns.

    Provides the prices for the 4-hour study. Returns one row per symbol and block that has a bar.
    """
    return block_bars(load_bars(spark, data_dir))


def bars_resample_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's bars to one-minute bars with open-to-close returns.

    Provides the prices for the minute study. Minutes without a bar are omitted.
    """
    return minute_bars(load_bars(spark, data_dir))


def bars_chronological_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corrected bars for all symbols in time order, with a global row number.

    Consumers can replay the market history or resume from a ``row_no``. Timestamp ties are broken by symbol.
    """
    numbered = number_rows(
        load_bars(spark, data_dir).drop("bar_id"), ["bar_time", "symbol"], "row_no"
    )
    history = numbered.select(
        "row_no", F.to_date("bar_time").alias("bar_date"), "bar_time", "symbol", *OHLCV
    )
    return Outputs(spark, output_dir, data_dir).table("bar_history", history)


def bar_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's returns, plus its trailing mean, volatility and relative volume over 3 and 5 bars.

    Windows are row-based, partitioned by symbol and can span days. A statistic is null unless its window is complete.
    """
    raw_bars = load_table(spark, data_dir, "company_bars")
    return rolling_bar_features(current_bars(raw_bars), sized_like=raw_bars)


def approx_return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each symbol's bar returns within 0.1% rank error, for scaling very long series.

    Exact quartiles would require all of a symbol's returns in one partition. Each estimate is an observed return.
    """
    returns = load_bars(spark, data_dir).select(
        "symbol", bar_return("open_price", "close_price").alias("value")
    )
    estimates = F.percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    stats = (
        returns.dropna()
        .groupBy("symbol")
        .agg(F.count("*").alias("n_returns"), estimates.alias("quartiles"))
    )
    quartiles = (F.element_at("quartiles", i).alias(f"q{i}") for i in (1, 2, 3))
    return stats.select("symbol", "n_returns", *quartiles).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
