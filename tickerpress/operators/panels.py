"""Panel datasets that join news to prices from the same period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.functions.numbers import bar_return
from tickerpress.functions.times import minute_start
from tickerpress.functions.windows import high_to_high_return
from tickerpress.operators.articles import filter_timestamped_articles
from tickerpress.operators.bars import OHLCV
from tickerpress.operators.joins import Lookup
from tickerpress.operators.ordering import sort_by_time
from tickerpress.operators.reshape import SUFFIXES
from tickerpress.operators.sentiment import block_sentiment
from tickerpress.operators.symbols import Symbols
from tickerpress.scratch import materialize

GRID_KEY = ("block_start", "article_no")

# Grid columns included in a block panel.
PANEL_NEWS = (*GRID_KEY, "block_no", "time_block", "article_count", "sentiment")


class SymbolPrices:
    """A per-period price lookup for the given symbols.

    For short symbol lists, prices are packed into one map per period. News rows are then replicated per symbol only
    after the join and sort, so they are shuffled once rather than once per symbol.
    """

    def __init__(
        self, bars: DataFrame, period_col: str, values: Sequence[str], symbols: Symbols
    ):
        self._symbols = symbols
        self._period = period_col
        self._values = values
        if symbols.are_few:
            self._prices = self._pack(bars)
        else:
            self._prices = Lookup(
                bars.select("symbol", period_col, *values), ["symbol", period_col]
            )

    def _pack(self, bars: DataFrame) -> Lookup:
        price_map = F.map_from_entries(
            F.collect_list(F.struct("symbol", F.struct(*self._values)))
        )
        return Lookup(
            self._symbols.keep(bars)
            .groupBy(self._period)
            .agg(price_map.alias("_prices")),
            [self._period],
        )

    @staticmethod
    def _with_packed(
        df: DataFrame, price_lookup: Lookup, order: Sequence[str]
    ) -> DataFrame:
        if order and price_lookup.fits_broadcast:
            # A broadcast join preserves this partitioning, so the sort below is local and the maps are never shuffled.
            df = df.repartitionByRange(*map(F.asc_nulls_last, order))
        joined_df = price_lookup.join_to(df, "left")
        return sort_by_time(joined_df, order) if order else joined_df

    def beside(self, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Join prices by period in long format: one row per news row and symbol, with nulls for missing prices."""
        if not self._symbols.are_few:
            panel_df = self._prices.join_to(self._symbols.repeat(df), "left")
            return (sort_by_time(panel_df, order) if order else panel_df).select(
                "symbol", *df.columns, *self._values
            )
        replicated_df = self._symbols.repeat(self._with_packed(df, self._prices, order))
        priced_df = replicated_df.withColumn(
            "_own", F.try_element_at("_prices", F.col("symbol"))
        )
        return priced_df.select("symbol", *df.columns, "_own.*")

    def across(
        self, df: DataFrame, suffixes: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Return :meth:`beside` in wide format: one row per news row, with a ``<symbol>_<suffix>`` column per value."""
        price_lookup = (
            self._prices if self._symbols.are_few else self._pack(self._prices.table)
        )
        price_cols = [
            F.try_element_at("_prices", F.lit(symbol))[field].alias(
                f"{symbol}_{suffix}"
            )
            for symbol in self._symbols.names()
            for field, suffix in zip(self._values, suffixes, strict=True)
        ]
        return self._with_packed(df, price_lookup, order).select(
            *df.columns, *price_cols
        )


def block_prices(bars: DataFrame, symbols: Symbols) -> SymbolPrices:
    """Build the block panel's lookup of OHLCV values and returns from block bars."""
    return SymbolPrices(bars, "block_start", [*OHLCV, "bar_return"], symbols)


def block_panel(grid_df: DataFrame, prices: SymbolPrices) -> DataFrame:
    """Join every grid row to each symbol's :func:`block_prices`, sorted by time."""
    return prices.beside(grid_df.select(*PANEL_NEWS), GRID_KEY)


def wide_block_panel(grid_df: DataFrame, prices: SymbolPrices) -> DataFrame:
    """Build a wide :func:`block_panel`: one row per grid row, with ``<symbol>_open`` to ``<symbol>_return`` columns."""
    return prices.across(grid_df.select(*PANEL_NEWS), [*SUFFIXES, "return"], GRID_KEY)


def fill_missing_blocks(bars: DataFrame, symbols: Symbols) -> DataFrame:
    """Return a bar for every symbol in every block present in ``bars``. Added bars have null prices and volume 0."""
    spine_df = symbols.repeat(bars.select("block_start").distinct())
    return spine_df.join(bars, ["symbol", "block_start"], "left").fillna(
        0, ["volume", "n_bars"]
    )


def minute_news(scraped_df: DataFrame) -> DataFrame:
    """Return the timestamped scraped rows with their minute and sentiment, without deduplicating."""
    minute = minute_start("published_at").alias("minute_start")
    return filter_timestamped_articles(scraped_df).select(
        "scrape_id", "published_at", minute, "sentiment"
    )


def minute_panel(news_df: DataFrame, bars: DataFrame, symbols: Symbols) -> DataFrame:
    """Join :func:`minute_news` to each symbol's bar for that minute, with the return as a fraction and a percentage."""
    prices = SymbolPrices(
        bars, "minute_start", ["open_price", "close_price", "bar_return"], symbols
    )
    return prices.beside(news_df).withColumn("return_pct", F.col("bar_return") * 100)


def build_returns_lookup(
    bars: DataFrame, period: str, value_col: str = "bar_return"
) -> Lookup:
    """Build a lookup, keyed by period, of the bars with a non-null ``value_col``, aliased as ``actual``.

    An inner join to news yields only the panel rows that have a value.
    """
    return Lookup(
        bars.select("symbol", period, F.col(value_col).alias("actual")).dropna(
            subset="actual"
        ),
        [period],
    )


def bar_high_returns(bars: DataFrame) -> DataFrame:
    """Return each block bar's high and its percent change from the symbol's previous bar.

    Each window partition holds at most one row per calendar block.
    """
    window = Window.partitionBy("symbol").orderBy("block_start")
    return bars.select(
        "symbol",
        "block_start",
        "high_price",
        high_to_high_return("high_price", window).alias("bar_high_return"),
    )


def high_return_panel(
    grid_df: DataFrame, bar_highs_df: DataFrame, symbols: Symbols
) -> DataFrame:
    """Build a panel of :func:`bar_high_returns`, adding each high's percent change from the previous panel row.

    A block's first row is compared with the previous grid block, and every other row with its own block. Both
    returns can therefore be derived from one row per block, which avoids a window over the articles.
    """
    blocks_df = grid_df.groupBy("block_start", "block_no").agg(
        F.min("article_no").alias("opening_article")
    )
    window = Window.partitionBy("symbol").orderBy("block_no")
    is_consecutive = F.lag("block_no").over(window) == F.col("block_no") - 1
    highs_df = bar_highs_df.join(blocks_df, "block_start").withColumn(
        "previous_block_high", F.when(is_consecutive, F.lag("high_price").over(window))
    )
    values = ["high_price", "bar_high_return", "opening_article", "previous_block_high"]
    panel_df = SymbolPrices(highs_df, "block_start", values, symbols).beside(
        grid_df.select(*GRID_KEY)
    )
    is_first_in_block = F.col("article_no") == F.col("opening_article")
    previous_high = F.when(is_first_in_block, F.col("previous_block_high")).otherwise(
        F.col("high_price")
    )
    return panel_df.select(
        "symbol",
        *GRID_KEY,
        "high_price",
        "bar_high_return",
        bar_return(previous_high, "high_price", scale=100).alias("row_high_return"),
    )


def with_block_news(bars: DataFrame, articles_df: DataFrame) -> DataFrame:
    """Join each block bar's volume and return to the block's article count and mean sentiment."""
    prices_df = bars.select("symbol", "block_start", "volume", "bar_return")
    news_lookup = Lookup(block_sentiment(articles_df), ["block_start"])
    # A salted join scans its input twice, so materialize the aggregated bars, which are far fewer than the raw bars.
    return news_lookup.join_to(
        prices_df if news_lookup.fits_broadcast else materialize(prices_df), "left"
    ).select(
        "symbol",
        "block_start",
        F.coalesce("article_count", F.lit(0)).alias("article_count"),
        "mean_sentiment",
        "volume",
        "bar_return",
    )


def compute_panel_coverage(
    periods_df: DataFrame, bars: DataFrame, period_col: str, symbols: Symbols
) -> DataFrame:
    """Count each symbol's panel rows (``n_rows``) and non-null returns (``n_returns``) without building the panel.

    ``periods_df`` provides the panel's ``n_rows`` for each period.
    """
    counts_df = periods_df.select(period_col, "n_rows")
    totals_df = symbols.repeat(counts_df.agg(F.sum("n_rows").alias("n_rows")))
    priced_df = (
        symbols.keep(bars)
        .where(F.col("bar_return").isNotNull())
        .join(counts_df, period_col)
    )
    return (
        totals_df.unionByName(
            priced_df.select("symbol", F.col("n_rows").alias("n_returns")),
            allowMissingColumns=True,
        )
        .groupBy("symbol")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_rows", "n_returns")
            )
        )
    )
