"""Persistent tables that join news with prices, refreshing only the partitions where either input changed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerpress.concurrency import run_concurrently
from tickerpress.incremental.articles import ArticleTable
from tickerpress.incremental.bars import BarTable
from tickerpress.incremental.partitions import (
    DEFAULT_NUM_BUCKETS,
    PARTITION_COL,
    add_partition_column,
    filter_same_day_partitions,
    collect_partition_ids,
)
from tickerpress.incremental.stored_table import StoredTable
from tickerpress.operators.bars import block_bars, minute_bars
from tickerpress.operators.joins import join_lookup
from tickerpress.operators.panels import minute_news, with_block_news
from tickerpress.operators.symbols import Symbols
from tickerpress.scratch import materialize

_BLOCK_RETURNS_SCHEMA = (
    "symbol string, block_start timestamp_ntz, article_count bigint, mean_sentiment double, "
    "volume bigint, bar_return double"
)
_MINUTE_NEWS_SCHEMA = "scrape_id bigint, minute_start timestamp_ntz, sentiment double"
_MINUTE_MOVES_SCHEMA = f"symbol string, {_MINUTE_NEWS_SCHEMA}, open_price double, close_price double, bar_return double"


def _refresh_stale_partitions(
    target: StoredTable,
    news: StoredTable,
    bars: StoredTable,
    build_fn: Callable[[set[int], set[int]], DataFrame],
) -> None:
    """Rebuild the stale partitions of ``target``, including any left by an interrupted update.

    ``target`` must be partitioned like ``bars``. ``build_fn`` receives the partitions with changed bars, then all
    stale partitions, which also include those on days with changed news.
    """
    source_versions = target.latest()["notes"]
    changed_bar_partitions = bars.changed_since(source_versions.get("bars", 0))
    changed_news_partitions = news.changed_since(source_versions.get("news", 0))
    if changed_bar_partitions or changed_news_partitions:
        stale_partitions = changed_bar_partitions | filter_same_day_partitions(
            bars.partitions(), changed_news_partitions
        )
        target.replace(
            stale_partitions,
            build_fn(changed_bar_partitions, stale_partitions),
            bars=bars.latest()["number"],
            news=news.latest()["number"],
        )


class BlockReturnTable:
    """Stores each symbol's 4-hour volume and return, joined with the block's article count and mean sentiment."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        self.articles = ArticleTable(
            spark, f"{path}/articles", keep_text=False, buckets=buckets
        )
        self.bars = BarTable(spark, f"{path}/bars", buckets)
        self.table = StoredTable(
            spark,
            f"{path}/block_returns",
            f"{_BLOCK_RETURNS_SCHEMA}, {PARTITION_COL} bigint",
        )

    def _build(
        self, changed_bar_partitions: set[int], stale_partitions: set[int]
    ) -> DataFrame:
        price_cols = ["symbol", "block_start", "volume", "bar_return"]
        unchanged_prices_df = self.table.read(
            stale_partitions - changed_bar_partitions
        ).select(*price_cols)
        blocks_df = (
            block_bars(self.bars.read(changed_bar_partitions))
            .select(*price_cols)
            .union(unchanged_prices_df)
        )
        articles_df = self.articles.read(
            filter_same_day_partitions(
                self.articles.table.partitions(), stale_partitions
            )
        )
        return self.bars.partitioned(
            with_block_news(blocks_df, articles_df), "block_start"
        )

    def refresh(self, scraped_df: DataFrame, bars_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of scraped rows and raw bars. Batch IDs may arrive out of order.

        After a failure, retry the same batch; its rows are not double-counted.
        """
        run_concurrently(
            self.table.spark,
            lambda: self.articles.merge(scraped_df, batch_id),
            lambda: self.bars.upsert(bars_df),
        )
        _refresh_stale_partitions(
            self.table, self.articles.table, self.bars.table, self._build
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(PARTITION_COL)


class MinuteMoveTable:
    """Stores each selected company's price move in the minute of each scraped row. Either input may arrive first."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        companies: Symbols,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self.companies = companies
        self.news = StoredTable(
            spark, f"{path}/news", f"{_MINUTE_NEWS_SCHEMA}, {PARTITION_COL} bigint"
        )
        self.bars = BarTable(spark, f"{path}/bars", buckets)
        self.table = StoredTable(
            spark,
            f"{path}/minute_moves",
            f"{_MINUTE_MOVES_SCHEMA}, {PARTITION_COL} bigint",
        )

    def _add_news(self, scraped_df: DataFrame) -> None:
        minute_news_df = minute_news(scraped_df).drop("published_at")
        incoming_df = add_partition_column(
            minute_news_df, "minute_start", "scrape_id", self.bars.buckets
        )
        existing_df = self.news.read(collect_partition_ids(incoming_df))
        new_df = materialize(
            incoming_df.dropDuplicates(["scrape_id"]).join(
                existing_df, "scrape_id", "left_anti"
            )
        )
        if changed_partitions := collect_partition_ids(new_df):
            self.news.replace(
                changed_partitions,
                self.news.read(changed_partitions).unionByName(new_df),
            )

    def _build(self, _: set[int], stale_partitions: set[int]) -> DataFrame:
        minute_bars_df = minute_bars(self.bars.read(stale_partitions))
        moves_df = minute_bars_df.select(
            "symbol", "minute_start", "open_price", "close_price", "bar_return"
        )
        news_df = self.news.read(
            filter_same_day_partitions(self.news.partitions(), stale_partitions)
        )
        return self.bars.partitioned(
            join_lookup(news_df, moves_df, ["minute_start"]), "minute_start"
        )

    def update(self, scraped_df: DataFrame, bars_df: DataFrame) -> None:
        """Apply one batch of scraped rows and raw bars. Replaying a batch is a no-op."""
        run_concurrently(
            self.table.spark,
            lambda: self._add_news(scraped_df),
            lambda: self.bars.upsert(self.companies.keep(bars_df)),
        )
        _refresh_stale_partitions(self.table, self.news, self.bars.table, self._build)

    def read(self) -> DataFrame:
        return self.table.read().drop(PARTITION_COL)
