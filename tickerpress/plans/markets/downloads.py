"""Hourly bars from vendor downloads, in long and wide format."""

from pyspark.sql import DataFrame, SparkSession

from tickerpress.concurrency import run_concurrently
from tickerpress.functions.times import parse_time_block, time_block
from tickerpress.operators.bars import OHLCV, block_bars, nullify_non_finite_prices
from tickerpress.operators.ordering import sort_by_time, number_rows
from tickerpress.operators.reshape import pivot_bars_to_wide, wide_bars_to_long
from tickerpress.operators.symbols import Symbols
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.price_downloads import (
    get_latest_valid_bars,
    parse_download_lines,
    failed_downloads,
    rejected_lines,
)
from tickerpress.sources.tables import load_table, tracked_companies


def hourly_bars_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw downloads into one table of hourly bars, quarantining failed downloads and invalid lines.

    Downloads overlap and contain revisions, so only the latest line per symbol and timestamp is kept. Invalid input
    does not fail the load.
    """
    lines = materialize(
        parse_download_lines(load_table(spark, data_dir, "price_downloads"))
    )
    tables = Outputs(spark, output_dir, data_dir).tables(
        hourly_bars=get_latest_valid_bars(lines),
        rejected_lines=rejected_lines(lines),
        failed_downloads=failed_downloads(lines),
    )
    return tables["hourly_bars"]


def downloads_to_company_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``company_bars`` input table for the 4-hour study from the hourly downloads.

    Pass the input directory as ``output_dir`` to write it where the study reads. Bar IDs follow time, then symbol.
    """
    bars = get_latest_valid_bars(
        parse_download_lines(load_table(spark, data_dir, "price_downloads"))
    )
    numbered = number_rows(bars, ["bar_time", "symbol"], "bar_id").select(
        "bar_id", "symbol", "bar_time", *OHLCV
    )
    return Outputs(spark, output_dir, data_dir).table("company_bars.parquet", numbered)


class CompanyDownloads:
    """Tracked companies' downloads, parsed once into hourly ``bars`` and the ``companies`` with at least one bar."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tracked = tracked_companies(spark, data_dir)
        self._lines = materialize(
            parse_download_lines(
                self.tracked.keep(load_table(spark, data_dir, "price_downloads"))
            )
        )
        self.bars = get_latest_valid_bars(self._lines)
        self.companies = Symbols(materialize(self.bars.select("symbol").distinct()))

    def wide(self) -> DataFrame:
        """Pivot the bars to one row per timestamp, with columns ``ABC_open`` to ``ABC_volume`` for each company."""
        return pivot_bars_to_wide(
            self.bars, {symbol: symbol for symbol in self.companies.names()}
        )

    def report(self, outputs: Outputs, job_name: str) -> None:
        """Write failed downloads, rejected lines and companies without bars as the job's detail tables."""
        outputs.details(
            job_name,
            failed_downloads=failed_downloads(self._lines),
            rejected_lines=rejected_lines(self._lines),
            companies_without_bars=self.tracked.table.join(
                self.companies.table, "symbol", "left_anti"
            ),
        )


def hourly_company_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the tracked companies' hourly bars into a wide table keyed by time, with five columns per company.

    This layout is intended for spreadsheet users. Columns are named like ``ABC_open``, and gaps remain null. Companies
    without any bars are omitted and reported separately.
    """
    downloads = CompanyDownloads(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    wide_df = sort_by_time(downloads.wide(), ["bar_time"])
    run_concurrently(
        spark,
        lambda: outputs.export("hourly_company_table", wide_df, "parquet"),
        lambda: downloads.report(outputs, "hourly_company_table"),
    )
    return wide_df


def resample_wide_bars(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide price table and resample it to 4-hour bars, inferring symbols from the column names."""
    bars = nullify_non_finite_prices(wide_bars_to_long(wide_df)).withColumnRenamed(
        "label", "symbol"
    )
    blocks = block_bars(bars).withColumn("time_block", time_block("block_start"))
    parsed = blocks.withColumn("parts", parse_time_block("time_block"))
    return parsed.select("symbol", "time_block", "parts.*", *OHLCV, "bar_return")


def wide_bars_to_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the companies' wide hourly table to long-format 4-hour bars with returns.

    This unpivots the spreadsheet layout, producing one row per symbol for every block in the wide table.
    Tracked companies without any bars are omitted and reported separately.
    """
    downloads = CompanyDownloads(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    blocks, _ = run_concurrently(
        spark,
        lambda: outputs.table(
            "wide_bars_to_blocks", resample_wide_bars(downloads.wide())
        ),
        lambda: downloads.report(outputs, "wide_bars_to_blocks"),
    )
    return blocks
