"""News and company price panels, with train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import load_concurrently, run_concurrently
from tickerpress.functions.numbers import binarize, finite
from tickerpress.operators.articles import (
    distinct_articles,
    filter_timestamped_articles,
)
from tickerpress.operators.asof import asof_join
from tickerpress.operators.bars import BAR_KEY, block_bars, current_bars, minute_bars
from tickerpress.operators.grid import block_spine
from tickerpress.operators.joins import join_lookup
from tickerpress.operators.panels import (
    GRID_KEY,
    bar_high_returns,
    block_panel,
    block_prices,
    compute_panel_coverage,
    high_return_panel,
    minute_news,
    minute_panel,
)
from tickerpress.operators.reshape import union_tables
from tickerpress.operators.splits import SEED, assign_folds, random_split
from tickerpress.plans.markets.bars import (
    load_bars,
    load_block_returns,
    load_company_bars,
)
from tickerpress.plans.news.corpus import load_grid
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table, tracked_companies

# Minimum number of usable rows per company for each model type.
MIN_LASSO_ROWS = 1
MIN_BOOSTING_ROWS = 30


def news_price_panel_4h(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the 4-hour news grid to each tracked company's bar and return for the same block.

    This is the base table of the 4-hour study: one row per grid row and company, written in time order. Prices repeat
    across articles in the same block and are null where the company has no bar.
    """
    companies = tracked_companies(spark, data_dir)
    grid, prices = run_concurrently(
        spark,
        lambda: load_grid(spark, data_dir, ["sentiment"]),
        lambda: block_prices(
            block_bars(load_bars(spark, data_dir, companies)), companies
        ),
    )
    return Outputs(spark, output_dir, data_dir).table(
        "news_price_panel_4h", block_panel(grid, prices)
    )


def news_price_panel_minute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join timestamped scraped rows to each tracked company's bar and return for the same minute.

    This is the base table of the minute study. Prices are null where that exact minute has no bar.
    """
    companies = tracked_companies(spark, data_dir)
    news = minute_news(load_table(spark, data_dir, "scraped_articles"))
    panel = minute_panel(
        news, minute_bars(load_bars(spark, data_dir, companies)), companies
    )
    return Outputs(spark, output_dir, data_dir).table("news_price_panel_minute", panel)


def load_high_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the tracked companies' 4-hour highs and their bar-to-bar returns."""
    return materialize(bar_high_returns(block_bars(load_company_bars(spark, data_dir))))


def panel_high_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 4-hour panel's high-to-high percent returns, both bar-to-bar and row-to-row.

    The bar-to-bar return is the target of the regression and direction studies. The row-to-row return is 0 for all but
    the first article in a block.
    """
    grid, highs = load_concurrently(spark, data_dir, load_grid, load_high_returns)
    panel = high_return_panel(grid, highs, tracked_companies(spark, data_dir))
    return Outputs(spark, output_dir, data_dir).table("panel_high_returns", panel)


def return_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's usable returns in both panels and flag whether they meet each model's minimum.

    Run this before the studies to see which companies they will skip. Returns two rows per tracked company.
    """
    companies = tracked_companies(spark, data_dir)
    scraped = load_table(spark, data_dir, "scraped_articles")
    bars = load_bars(spark, data_dir, companies)
    blocks = block_spine(distinct_articles(scraped)).withColumn(
        "n_rows", F.greatest("article_count", F.lit(1))
    )
    minutes = (
        minute_news(scraped).groupBy("minute_start").agg(F.count("*").alias("n_rows"))
    )
    coverage_by_panel = {
        "4h": compute_panel_coverage(
            blocks, block_bars(bars), "block_start", companies
        ),
        "minute": compute_panel_coverage(
            minutes, minute_bars(bars), "minute_start", companies
        ),
    }
    return union_tables(coverage_by_panel, "panel").select(
        "symbol",
        "panel",
        "n_rows",
        "n_returns",
        (F.col("n_returns") >= MIN_LASSO_ROWS).alias("enough_for_lasso"),
        (F.col("n_returns") >= MIN_BOOSTING_ROWS).alias("enough_for_boosting"),
    )


def panel_random_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly split each company's panel rows with a return into 70/30 train/test sets, stratified by direction.

    Stratification keeps the proportion of up moves the same in both sets. The split is deterministic for a given seed.
    """
    grid, returns = load_concurrently(spark, data_dir, load_grid, load_block_returns)
    labelled = returns.join_to(grid).select(
        "symbol", *GRID_KEY, binarize("actual").alias("direction")
    )
    return random_split(labelled, ["symbol", "direction"], GRID_KEY, seed=seed)


def panel_block_folds(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each company's blocks to five folds, keeping articles that share a price bar in the same fold.

    Assigning folds by row would leak the target between training and validation sets. Returns one row per panel row
    that has a return.
    """
    grid, returns = load_concurrently(spark, data_dir, load_grid, load_block_returns)
    blocks = returns.join_to(grid.select("block_start").distinct()).drop("actual")
    folds = assign_folds(
        blocks, ["symbol"], ["block_start"], seed=seed, size="n_blocks"
    )
    return join_lookup(grid.select(*GRID_KEY), folds, ["block_start"]).select(
        "symbol", *GRID_KEY, "n_blocks", "fold"
    )


def article_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join scraped rows to each tracked company's latest bar at publication time.

    This provides a price even when the same minute has no bar. Pairs with no bar in the preceding 24 hours are dropped.
    """
    companies = tracked_companies(spark, data_dir)
    articles = filter_timestamped_articles(
        load_table(spark, data_dir, "scraped_articles")
    ).select("scrape_id", "published_at")
    tracked_bars = companies.keep(load_table(spark, data_dir, "company_bars"))
    bars = tracked_bars.select(
        "symbol",
        "bar_time",
        "bar_id",
        finite("close_price").alias("close_price"),
        "volume",
    )
    pairs = companies.repeat(articles)
    matched = asof_join(
        pairs,
        bars,
        "published_at",
        "bar_time",
        by=["symbol"],
        prefer=["bar_id"],
        tick="1 second",
    )
    return matched.select(
        "scrape_id", "symbol", "published_at", "bar_time", "close_price", "volume"
    )


def bar_news_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every symbol's bars to the latest scraped row published in the preceding 24 hours.

    This gives the most recent news available at each bar. Bars without a match are dropped.
    """
    scraped = load_table(spark, data_dir, "scraped_articles")
    news = filter_timestamped_articles(scraped).select(
        "scrape_id", "published_at", "sentiment"
    )
    raw_bars = load_table(spark, data_dir, "company_bars")
    bars = current_bars(raw_bars).select(*BAR_KEY)
    return asof_join(
        bars,
        news,
        "bar_time",
        "published_at",
        prefer=["scrape_id"],
        tick="1 second",
        sized_like=raw_bars,
    )
