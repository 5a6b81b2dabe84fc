"""Apply corrections to long-format price bars and resample them to coarser periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.functions.numbers import bar_return, binarize, finite, growth_rate
from tickerpress.functions.times import BLOCK_HOURS, parse_timestamp_ntz
from tickerpress.functions.windows import pct_change

BAR_KEY = ("symbol", "bar_time")
PRICES = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICES, "volume")


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({name: finite(name) for name in PRICES})


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Rows with the same key and version must be identical.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle and unused columns are pruned.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    return df.groupBy(*keys).agg(
        F.max(version_col).alias(version_col),
        *(F.max_by(name, version_col).alias(name) for name in value_cols),
    )


def current_bars(bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar by symbol and time, dropping duplicates and rows with no timestamp."""
    timestamped = nullify_non_finite_prices(bars.where(F.col("bar_time").isNotNull()))
    return get_latest_versions(timestamped, BAR_KEY, "bar_id")


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per symbol and local ``quote_date``. ``bar_time`` is local time without the offset."""
    timestamped = (
        nullify_non_finite_prices(quotes)
        .withColumn("bar_time", parse_timestamp_ntz("quote_time"))
        .drop("quote_time")
    )
    dated = timestamped.withColumn("quote_date", F.to_date("bar_time")).where(
        F.col("quote_date").isNotNull()
    )
    return get_latest_versions(dated, ["symbol", "quote_date"], "quote_id")


def aggregate_ohlcv(bars: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Compute the first open, highest high, lowest low, last close and total volume per key, ignoring nulls."""

    def order_if_not_null(name: str):
        return F.when(F.col(name).isNotNull(), F.col(order_col))

    return bars.groupBy(*keys).agg(
        F.min_by("open_price", order_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_if_not_null("close_price")).alias("close_price"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        F.count("*").alias("n_bars"),
    )


def resample_ohlcv(bars: DataFrame, width: str, start: str) -> DataFrame:
    """Resample bars to left-closed periods such as ``"4 hours"``, keyed by column ``start``, and add ``bar_return``."""
    bucketed = bars.withColumn(start, F.window("bar_time", width)["start"])
    resampled = aggregate_ohlcv(bucketed, ["symbol", start], "bar_time")
    return resampled.withColumn("bar_return", bar_return("open_price", "close_price"))


def block_bars(bars: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """Resample to one bar per symbol and ``block_start``."""
    return resample_ohlcv(bars, f"{hours} hours", "block_start")


def minute_bars(bars: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and ``minute_start``."""
    return resample_ohlcv(bars, "1 minute", "minute_start")


def daily_bars(fund_prices: DataFrame) -> DataFrame:
    """Aggregate fund prices to daily bars, with the return since the last non-null close (else 0) and its direction.

    The window runs after aggregation, so it processes one row per fund and date regardless of input size.
    """
    dated = (
        nullify_non_finite_prices(fund_prices)
        .withColumnRenamed("local_date", "trade_date")
        .dropna(subset="trade_date")
    )
    daily = aggregate_ohlcv(dated, ["symbol", "trade_date"], "line_id").drop("n_bars")
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_return = growth_rate(
        "close_price", F.last("close_price", ignorenulls=True).over(prior_days_window)
    )
    return daily.withColumn(
        "daily_return", F.coalesce(daily_return, F.lit(0.0))
    ).withColumn("direction", binarize("daily_return"))


def close_to_close_returns(quotes: DataFrame) -> DataFrame:
    """Filter the latest quotes to those with a close and add ``daily_return`` since the symbol's previous close."""
    window = Window.partitionBy("symbol").orderBy("quote_date")
    return quotes.where(F.col("close_price").isNotNull()).withColumn(
        "daily_return", pct_change("close_price", window)
    )
