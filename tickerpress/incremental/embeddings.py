"""An incremental embedding store that encodes only new texts."""

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.text import text_hash
from tickerpress.incremental.partitions import PARTITION_COL
from tickerpress.incremental.stored_table import StoredTable
from tickerpress.models.inference import model_output
from tickerpress.models.text_models import TextModel
from tickerpress.operators.articles import article_text
from tickerpress.scratch import materialize_with_metrics
from tickerpress.session import compute_partitions

_log = logging.getLogger(__name__)

_MIN_TEXTS_PER_TASK = 500
_SCHEMA = f"text_hash binary, first_scrape_id bigint, {PARTITION_COL} bigint, embedding array<float>"


def _get_encoder_id(encoder: TextModel) -> str:
    """Return the encoder's ``name``, falling back to its repr for a dataclass or its class name otherwise."""
    fallback_id = (
        repr(encoder)
        if dataclasses.is_dataclass(encoder)
        else type(encoder).__qualname__
    )
    return getattr(encoder, "name", fallback_id)


class EmbeddingStore:
    """Stores one embedding per distinct text. Each run atomically appends a partition.

    Embeddings from different models are not comparable, so the store only accepts the encoder that first wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, encoder: TextModel):
        self.encoder = encoder
        self.table = StoredTable(
            spark, path, _SCHEMA, encoder=_get_encoder_id(encoder), width=encoder.width
        )

    def backfill(self, scraped_df: DataFrame) -> int:
        """Encode and append the scraped texts that are not yet stored, and return the number added.

        New texts are identified by hash, which avoids shuffling the full text of existing ones for comparison.
        """
        run_no = len(self.table.partitions()) + 1
        texts_df = scraped_df.select("scrape_id", article_text().alias("text")).dropna()
        first_scrapes_df = texts_df.groupBy(text_hash("text").alias("text_hash")).agg(
            F.min("scrape_id").alias("scrape_id")
        )
        unmatched_df = first_scrapes_df.join(
            self.table.read(), "text_hash", "left_anti"
        )
        new_df, metrics = materialize_with_metrics(unmatched_df, texts=F.count("*"))
        num_tasks = min(
            compute_partitions(self.table.spark),
            metrics["texts"] // _MIN_TEXTS_PER_TASK + 1,
        )
        encoded_df = (
            new_df.join(texts_df, "scrape_id")
            .repartition(num_tasks, "text_hash")
            .withColumnRenamed("scrape_id", "first_scrape_id")
            .withColumns(
                {
                    PARTITION_COL: F.lit(run_no).cast("bigint"),
                    "embedding": model_output("text", self.encoder),
                }
            )
        )
        self.table.replace(
            [run_no], encoded_df if metrics["texts"] else self.table.read([])
        )
        _log.info(
            "Run %d encoded %d texts into %s", run_no, metrics["texts"], self.table.path
        )
        return metrics["texts"]

    def read(self) -> DataFrame:
        run_no = F.col(PARTITION_COL).cast("int").alias("run_no")
        return self.table.read().select(
            "text_hash", "first_scrape_id", run_no, "embedding"
        )
