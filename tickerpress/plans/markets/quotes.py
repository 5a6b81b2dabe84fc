"""Daily quotes of world indices, sector funds and other securities."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.statistics import correlation
from tickerpress.operators.asof import asof_join_daily
from tickerpress.operators.bars import OHLCV, close_to_close_returns, get_latest_quotes
from tickerpress.operators.joins import Lookup, label_symbols
from tickerpress.operators.ordering import sort_by_time
from tickerpress.operators.reshape import (
    SUFFIXES,
    pivot_bars_to_wide,
    wide_bars_to_long,
)
from tickerpress.plans.news.sentiment import daily_sentiment
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table, load_symbol_display_names


def quote_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close daily returns for every quoted security, with labels for tracked symbols.

    Days without a close are skipped, so a return may span several days. A symbol's first return is null.
    """
    returns = close_to_close_returns(
        get_latest_quotes(load_table(spark, data_dir, "daily_quotes"))
    )
    labelled = label_symbols(returns, load_table(spark, data_dir, "tracked_symbols"))
    return labelled.select(
        "symbol", "quote_date", "kind", "display_name", "close_price", "daily_return"
    )


def _sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    funds = Lookup(
        load_table(spark, data_dir, "tracked_symbols").where(F.col("kind") == "sector"),
        ["symbol"],
    )
    quotes = funds.join_to(load_table(spark, data_dir, "daily_quotes"), "left_semi")
    labelled = funds.join_to(
        close_to_close_returns(get_latest_quotes(quotes)).dropna(subset="daily_return")
    )
    return labelled.select(
        "symbol", "quote_date", F.col("display_name").alias("sector"), "daily_return"
    )


def sector_return_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a long-format panel of date, sector and daily return from the sector funds' adjusted closes.

    Used to compare sectors around a news event. Returns one row per fund and date with a non-null return.
    """
    return Outputs(spark, output_dir, data_dir).table(
        "sector_return_panel", _sector_returns(spark, data_dir)
    )


def sector_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each sector's daily returns with same-day news sentiment, falling back to the previous day.

    Shows which sectors are sensitive to the news. A sector's funds are pooled, with equal weight per fund-day.
    """
    sentiment = daily_sentiment(spark, data_dir).select("news_date", "sentiment_mean")
    joined = asof_join_daily(
        _sector_returns(spark, data_dir), sentiment, "quote_date", "news_date"
    )
    return joined.groupBy("sector").agg(
        F.count_distinct("symbol").alias("n_funds"),
        F.count("*").alias("n_rows"),
        F.avg("daily_return").alias("mean_return"),
        correlation("daily_return", "sentiment_mean").alias("correlation"),
    )


def _column_labels(names: dict[str, str]) -> dict[str, str]:
    """Map each symbol to its display name, appending the symbol if the name is empty or not unique (ignoring case)."""
    name_counts = Counter(name.lower() for name in names.values() if name)
    return {
        symbol: name if name_counts[name.lower()] == 1 else f"{name} ({symbol})"
        for symbol, name in names.items()
    }


def world_index_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align the world indices' daily bars on local wall-clock time.

    Writes the wide table and the indices that have no quotes, and returns the wide table unpivoted to long format.
    """
    names = load_symbol_display_names(spark, data_dir, "index")
    labels = _column_labels(names)
    indices = load_table(spark, data_dir, "tracked_symbols").where(
        F.col("kind") == "index"
    )
    quotes = get_latest_quotes(
        load_table(spark, data_dir, "daily_quotes").where(F.col("symbol").isin(*names))
    )
    wide_bars = pivot_bars_to_wide(
        quotes, labels, [suffix.title() for suffix in SUFFIXES]
    )
    output_tables = Outputs(spark, output_dir, data_dir).tables(
        world_indices=sort_by_time(wide_bars, ["bar_time"]),
        indices_without_quotes=indices.join(
            quotes.select("symbol").distinct(), "symbol", "left_anti"
        ),
    )

    def map_label_to(targets: Iterable[str]) -> Column:
        keys, values = (
            F.lit(list(items)).cast("array<string>")
            for items in (labels.values(), targets)
        )
        return F.element_at(F.map_from_arrays(keys, values), F.col("label"))

    return wide_bars_to_long(output_tables["world_indices"]).select(
        "bar_time",
        map_label_to(names).alias("symbol"),
        map_label_to(names.values()).alias("index_name"),
        *OHLCV,
    )
