"""Streaming jobs that write to stored tables.

News and corrections can arrive weeks late and must not be dropped, so no job sets a watermark. Small state (per date,
word or response id) is kept in Spark's state store. State as large as the data (bars, article texts) is kept in the
stored tables, which each micro-batch is merged into. Every sink is idempotent, which together with the stream's
checkpoint gives exactly-once results across restarts.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpress.functions.text import clean_headline, extract_words
from tickerpress.incremental.articles import ArticleTable
from tickerpress.incremental.bars import BlockBarTable
from tickerpress.incremental.panels import MinuteMoveTable
from tickerpress.incremental.partitions import DEFAULT_NUM_BUCKETS, PARTITION_COL
from tickerpress.incremental.stored_table import StoredTable
from tickerpress.operators.joins import Lookup
from tickerpress.operators.sentiment import daily_statistics
from tickerpress.operators.symbols import Symbols
from tickerpress.operators.terms import remove_stop_words
from tickerpress.scratch import materialize_with_metrics
from tickerpress.session import shuffling_into
from tickerpress.sources.filesystem import read_text
from tickerpress.sources.news_responses import parse_headlines
from tickerpress.sources.tables import SCHEMAS

_AGGREGATE_PARTITIONS = 4096


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job in which ``store`` writes each micro-batch and ``read`` returns the current table.

    The table and the checkpoint are stored under ``folder``; restarting with the same folder resumes the job.
    ``state_partitions`` sets the number of state store partitions, which cannot change after the first start.
    """

    stream: DataFrame
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    folder: str
    state_partitions: int | None = None

    def start(self, **trigger_kwargs) -> StreamingQuery:
        """Start the streaming query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.store)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with shuffling_into(self.stream.sparkSession, self.state_partitions):
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def _build_aggregate_upsert_job(
    agg_df: DataFrame, folder: str, keys: Sequence[str], state_partitions: int
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table hash-partitioned by ``keys``."""
    agg_df = agg_df.withColumn(
        PARTITION_COL, F.pmod(F.xxhash64(*keys), _AGGREGATE_PARTITIONS)
    )
    table = StoredTable(agg_df.sparkSession, f"{folder}/totals", agg_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df, metrics = materialize_with_metrics(
            batch_df, partitions=F.collect_set(PARTITION_COL)
        )
        unchanged_df = table.read(metrics["partitions"]).join(
            updates_df, list(keys), "left_anti"
        )
        table.replace(metrics["partitions"], unchanged_df.unionByName(updates_df))

    return StreamJob(
        agg_df,
        upsert_batch,
        lambda: table.read().drop(PARTITION_COL),
        folder,
        state_partitions,
    )


def daily_sentiment_job(scraped: DataFrame, folder: str) -> StreamJob:
    """Build a job that updates daily sentiment statistics from scraped rows, with one state row per date."""
    return _build_aggregate_upsert_job(
        daily_statistics(scraped), folder, ["news_date"], state_partitions=4
    )


def headline_terms_job(
    responses: DataFrame,
    folder: str,
    stop_words: Lookup,
    state_partitions: int | None = None,
) -> StreamJob:
    """Build a job that updates headline word counts per language, deduplicating responses by ``response_id``.

    The state store holds one key per response and one row per word, and defaults to one partition per core.
    """
    state_partitions = (
        state_partitions or responses.sparkSession.sparkContext.defaultParallelism
    )
    headlines_df = parse_headlines(responses.dropDuplicates(["response_id"]))
    tokenized_df = headlines_df.select(
        "lang", extract_words(clean_headline("title")).alias("words")
    )
    words_df = remove_stop_words(
        tokenized_df.select("*", F.posexplode_outer("words").alias("pos", "word")),
        stop_words,
    )
    is_first_in_title = F.array_position("words", F.col("word")) == F.col("pos") + 1
    word_counts_df = (
        words_df.where(F.col("word").isNotNull())
        .groupBy("lang", "word")
        .agg(
            F.count_if(is_first_in_title).alias("doc_freq"),
            F.count("*").alias("occurrences"),
        )
    )
    return _build_aggregate_upsert_job(
        word_counts_df, folder, ["lang", "word"], state_partitions
    )


def article_dedup_job(
    scraped: DataFrame, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> StreamJob:
    """Build a job that merges scraped rows, arriving in any order, into the deduplicated article table.

    The table rejects a stream whose checkpoint was reset, because replaying it would double-count every row.
    """
    table = ArticleTable(scraped.sparkSession, f"{folder}/articles", buckets=buckets)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            read_text(batch_df.sparkSession, f"{folder}/checkpoint/metadata")
        )["id"]
        table.merge(batch_df, batch_id, feed=query_id)

    return StreamJob(scraped, merge_batch, table.read, folder)


def block_bars_job(
    bars: DataFrame, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> StreamJob:
    """Build a job that updates 4-hour bars and returns, handling duplicates, corrections and late-arriving rows."""
    table = BlockBarTable(bars.sparkSession, folder, buckets)
    return StreamJob(
        bars, lambda batch_df, _: table.update(batch_df), table.read, folder
    )


def minute_moves_job(
    scraped: DataFrame,
    bars: DataFrame,
    folder: str,
    companies: Symbols,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Build a job that joins the article and bar streams to get each company's price move in the publication minute."""
    table = MinuteMoveTable(scraped.sparkSession, folder, companies, buckets)
    news_df = scraped.select("scrape_id", "publish_date", "publish_time", "sentiment")

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        is_news = F.col("scrape_id").isNotNull()
        table.update(
            batch_df.where(is_news).select(*news_df.columns),
            batch_df.where(~is_news).select(*bars.columns),
        )

    return StreamJob(
        news_df.unionByName(bars, allowMissingColumns=True),
        merge_batch,
        table.read,
        folder,
    )
