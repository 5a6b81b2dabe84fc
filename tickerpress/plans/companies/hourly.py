"""End-to-end company study on raw data: scraped articles and hourly vendor downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import run_concurrently
from tickerpress.models.inference import validate_model
from tickerpress.models.text_models import STAND_IN_ENCODER, TextModel
from tickerpress.operators.bars import block_bars
from tickerpress.operators.features import NewsSequence
from tickerpress.operators.grid import block_grid
from tickerpress.operators.panels import (
    GRID_KEY,
    PANEL_NEWS,
    block_prices,
    build_returns_lookup,
    wide_block_panel,
    fill_missing_blocks,
)
from tickerpress.operators.reshape import conform
from tickerpress.plans.companies.selection import fit_block_lasso
from tickerpress.plans.markets.downloads import CompanyDownloads
from tickerpress.plans.news.corpus import load_grid
from tickerpress.plans.news.embeddings import embedded_articles
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table


class _DownloadedBlocks:
    """The tracked companies' 4-hour bars, resampled from their hourly downloads."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.downloads = CompanyDownloads(spark, data_dir)
        self.bars = materialize(block_bars(self.downloads.bars))
        companies = self.downloads.companies
        self.prices = block_prices(fill_missing_blocks(self.bars, companies), companies)

    def write_panel(self, outputs: Outputs, name: str, grid: DataFrame) -> None:
        """Write the wide panel in chronological order, along with a report of the inputs that produced no prices."""
        run_concurrently(
            outputs.spark,
            lambda: outputs.export(
                name, wide_block_panel(grid, self.prices), "parquet"
            ),
            lambda: self.downloads.report(outputs, name),
        )


def hourly_news_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 4-hour news and price panel from raw hourly downloads and scraped articles in a single job.

    The panel is written in wide format, sorted by time, with columns ``ABC_open`` to ``ABC_return`` for each company.
    It is returned in long format, with one row per grid row and company. Hours found in multiple downloads are
    deduplicated, keeping the latest version. Volume is 0 in blocks where only other companies traded; if none traded,
    it is null, like the prices. Failed downloads, rejected lines and companies with no bars are excluded and reported.
    """
    grid, blocks = run_concurrently(
        spark,
        lambda: load_grid(spark, data_dir, ["sentiment"]),
        lambda: _DownloadedBlocks(spark, data_dir),
    )
    blocks.write_panel(Outputs(spark, output_dir, data_dir), "hourly_news_panel", grid)
    return blocks.prices.beside(grid.select(*PANEL_NEWS))


def raw_news_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextModel = STAND_IN_ENCODER,
) -> DataFrame:
    """Embed the articles with ``encoder``, and select the dimensions that explain each company's 4-hour return.

    Requires only article texts and hourly downloads, and modifies neither. The LASSO uses all embedding dimensions of
    the current and previous grid rows; errors are in-sample. Returns one row per company with a return, and reports
    the rest as skipped. Also writes the embedded articles, the :func:`hourly_news_panel` panel, the LASSO curves and
    the non-zero coefficients. The default encoder is an untrained placeholder.
    """
    validate_model(spark, encoder)
    name = "raw_news_study"
    outputs = Outputs(spark, output_dir, data_dir)
    raw_articles = load_table(spark, data_dir, "scraped_articles")
    articles, blocks = run_concurrently(
        spark,
        lambda: outputs.table(
            f"{name}_articles", embedded_articles(raw_articles, encoder)
        ),
        lambda: _DownloadedBlocks(spark, data_dir),
    )
    grid = block_grid(articles.select("article_no", "published_at", "sentiment"))
    sequence = NewsSequence(grid.select("row_no", *GRID_KEY), "article_no", articles)
    returns = build_returns_lookup(blocks.bars, "block_start")
    lasso_fit, _ = run_concurrently(
        spark,
        lambda: fit_block_lasso(sequence, returns, encoder.width),
        lambda: blocks.write_panel(outputs, f"{name}_panel", grid),
    )

    variances = (
        returns.join_to(sequence.rows)
        .groupBy("symbol")
        .agg(F.var_pop("actual").alias("return_variance"))
    )
    summary = (
        lasso_fit.summary()
        .join(variances, "symbol")
        .withColumn("n_features", F.lit(len(lasso_fit.names)))
    )
    return outputs.with_details(
        name,
        conform(summary, first=["symbol", "n_rows", "return_variance", "n_features"]),
        curves=lasso_fit.curve(),
        coefficients=lasso_fit.coefficients(),
        skipped=blocks.downloads.tracked.table.join(variances, "symbol", "left_anti"),
    )
