"""Write a job's named tables to its output directory."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from tickerpress.concurrency import map_concurrently
from tickerpress.scratch import get_shared_folder
from tickerpress.sources.files import write_table
from tickerpress.sources.filesystem import qualify_path

_log = logging.getLogger(__name__)


class Outputs:
    """Writes each table to ``<folder>/<name>``, overwriting any existing table.

    ``folder`` defaults to a subdirectory of the shared checkpoint directory, common to all jobs on the same ``data_dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None, data_dir: str = "."):
        if not folder:
            data_dir_hash = hashlib.sha256(
                qualify_path(spark, str(data_dir)).encode()
            ).hexdigest()[:16]
            folder = f"{get_shared_folder(spark)}/tickerpress/output-{data_dir_hash}"
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def export(self, name: str, df: DataFrame, file_format: str = "csv") -> str:
        """Write a table for external tools and return its path."""
        write_table(df, self.path(name), file_format)
        _log.info("Wrote %s", self.path(name))
        return self.path(name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps don't recompute it."""
        return self.spark.read.schema(df.schema).parquet(
            self.export(name, df, "parquet")
        )

    def tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back, keyed by name."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda name: self.table(name, tables[name]), tables
                ),
            )
        )

    def details(self, name: str, **details: DataFrame) -> dict[str, DataFrame]:
        """Write detail tables named ``<name>_<detail>`` concurrently and read them back, keyed by detail."""
        written = self.tables(
            **{f"{name}_{detail}": table for detail, table in details.items()}
        )
        return dict(zip(details, written.values()))

    def with_details(
        self, name: str, result: DataFrame, **details: DataFrame
    ) -> DataFrame:
        """Write a result and its detail tables, named ``<name>_<detail>``, and read the result back."""
        return self.tables(
            **{name: result},
            **{f"{name}_{detail}": table for detail, table in details.items()},
        )[name]
