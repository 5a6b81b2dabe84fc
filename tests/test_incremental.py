"""Test that incremental tables match the batch results regardless of input batching, replays or interruptions."""

from contextlib import contextmanager
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_input_df,
    settings,
    run_duckdb_query,
    collect_tuples,
)
from tickerpress import plans
from tickerpress.incremental import stored_table
from tickerpress.incremental.articles import ArticleTable
from tickerpress.incremental.bars import BarTable, BlockBarTable
from tickerpress.incremental.embeddings import EmbeddingStore
from tickerpress.incremental.panels import BlockReturnTable
from tickerpress.incremental.partitions import PARTITION_COL, partition_predicate
from tickerpress.incremental.stored_table import StoredTable
from tickerpress.models.text_models import (
    STAND_IN_ENCODER,
    HashedWords,
    OnnxTransformer,
)
from tickerpress.plans.statements import load_statement
from tickerpress.sources import filesystem


@contextmanager
def stopping_before_commit(table: str = ""):
    """Interrupt an update after it writes its rows but before it commits the given table's new version."""
    original_publish = filesystem.publish_text

    def fail_on_commit(spark, path, text):
        if f"{table}/versions/" in path:
            raise InterruptedError
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", fail_on_commit)
        yield


def list_output_files(directory) -> set:
    return set(directory.rglob("*.*"))


def test_partition_overwrite_preserves_other_partitions_and_snapshots(spark, tmp_path):
    schema = f"{PARTITION_COL} bigint, n int"
    table = StoredTable(spark, tmp_path, schema)
    assert table.read().count() == 0
    initial_rows = [(-5, 1), (0, 2), (2**40, 3)]
    table.replace([-5, 0, 2**40], spark.createDataFrame(initial_rows, schema))
    snapshot_df = table.read()
    table.replace([-5, 0], spark.createDataFrame([(-5, 9)], schema))
    assert (
        collect_tuples(table.read()) == [(-5, 9), (2**40, 3)]
        and collect_tuples(snapshot_df) == initial_rows
    )
    assert table.unused_folders() == []
    table.replace([2**40], table.read([]))
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("step", [7, 1001, 100_000])
def test_partition_predicate_handles_short_and_long_lists(spark, step):
    df = spark.range(-40_000, 40_000).toDF(PARTITION_COL)
    partitions = range(-25_000, 25_000, step)
    assert [
        row[0] for row in collect_tuples(df.where(partition_predicate(partitions)))
    ] == list(partitions)
    assert df.where(~partition_predicate(partitions)).count() == 80_000 - len(
        partitions
    )


def test_updates_compact_folders_and_track_changed_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 4)
    table = StoredTable(spark, tmp_path, f"{PARTITION_COL} bigint")
    for partition in range(9):
        table.replace(
            [partition],
            spark.range(partition, partition + 1).toDF(PARTITION_COL),
            last=partition,
        )
    assert (
        collect_tuples(table.read()) == [(partition,) for partition in range(9)]
        and len(table.unused_folders()) >= 5
    )
    assert table.changed_since(7) == {7, 8} and table.latest()["notes"] == {"last": 8}


def test_late_bar_rewrites_only_its_bucket_and_replay_is_noop(spark, tmp_path):
    def make_bar(bar_id: int, symbol_no: int, day: int, high: float) -> tuple:
        return (
            bar_id,
            f"S{symbol_no}",
            datetime(2024, 1, day, 5),
            1.0,
            high,
            1.0,
            2.0,
            1,
        )

    history_df = make_input_df(
        spark,
        "company_bars",
        [make_bar(n, n % 64, 1 + n // 64, 9.0) for n in range(128)],
    )
    late_df = make_input_df(spark, "company_bars", [make_bar(500, 7, 1, 3.0)])
    table = BlockBarTable(spark, tmp_path)
    table.update(history_df)
    files_before = list_output_files(tmp_path)
    table.update(late_df.union(history_df))
    new_files = [
        path
        for path in list_output_files(tmp_path) - files_before
        if path.suffix == ".parquet"
    ]
    assert (
        len(
            {
                value
                for path in new_files
                for value in pq.read_table(path)[PARTITION_COL].to_pylist()
            }
        )
        == 1
    )
    assert collect_tuples(table.read().groupBy("high_price").count()) == [
        (3, 1),
        (9, 127),
    ]
    files_before = list_output_files(tmp_path)
    for replayed_df in (late_df, history_df):
        table.update(replayed_df)
    assert list_output_files(tmp_path) == files_before
    with pytest.raises(ValueError, match="was written with"):
        BlockBarTable(spark, tmp_path, buckets=4)


def test_out_of_order_article_batches_are_applied_exactly_once(spark, tmp_path):
    for batch_no in (0, 2, 1, 2, 0, 1, 5):
        batch = make_input_df(
            spark, "scraped_articles", [{"scrape_id": batch_no, "article_text": "text"}]
        )
        table = ArticleTable(spark, tmp_path)
        table.merge(batch, batch_no)
    assert table.read().first().copies == 4 and table.table.latest()["notes"][
        "applied"
    ] == [[0, 2], [5, 5]]


def test_upserts_are_order_independent_idempotent_and_atomic(spark, odd_dir, tmp_path):
    rows = generate_edge_case_tables()["company_bars"]
    first_batch, second_batch, third_batch = (
        make_input_df(spark, "company_bars", rows[i::3]) for i in range(3)
    )
    table = BarTable(spark, tmp_path)
    table.upsert(first_batch)
    snapshot = table.read().toArrow()
    with stopping_before_commit():
        table.upsert(second_batch)
    assert_same_rows(table.read(), snapshot)
    with settings(spark, LARGE_SCALE_CONF):
        table.upsert(third_batch)
    for batch in (second_batch, first_batch, first_batch.limit(0)):
        BarTable(spark, tmp_path).upsert(batch)
    assert_same_rows(
        table.read(), run_duckdb_query(load_statement("current_bars"), odd_dir)
    )


def test_block_returns_tolerate_replays_and_failure_between_commits(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    batches = [
        [
            make_input_df(spark, name, tables[name][offset::2])
            for name in ("scraped_articles", "company_bars")
        ]
        for offset in (1, 0)
    ]
    table = BlockReturnTable(spark, tmp_path)
    table.refresh(*batches[0], 0)
    with stopping_before_commit("block_returns"):
        table.refresh(*batches[1], 1)
    for batch_no in (1, 1, 0):
        BlockReturnTable(spark, tmp_path).refresh(*batches[batch_no], batch_no)
    assert_same_rows(
        table.read(),
        run_duckdb_query(load_statement("block_sentiment_returns"), odd_dir),
    )


def test_late_duplicate_rewrites_only_original_article_partition(spark, tmp_path):
    def make_article_df(scrape_id: int, day: int, sentiment: float):
        row = (
            scrape_id,
            date(2024, 1, day),
            "05:00:00",
            None,
            "text",
            None,
            None,
            sentiment,
        )
        return make_input_df(spark, "scraped_articles", [row])

    rows = [
        (day, "A", datetime(2024, 1, day, 5), 1.0, 2.0, 1.0, 2.0, 1) for day in (1, 2)
    ]
    bars_df = make_input_df(spark, "company_bars", rows)
    table = BlockReturnTable(spark, tmp_path)
    table.refresh(make_article_df(1, 1, 0.5), bars_df, 0)
    second_day_partitions = [max(table.table.partitions())]
    files_before = table.table.read(second_day_partitions).inputFiles()
    table.refresh(make_article_df(2, 2, 1.0), bars_df.limit(0), 1)
    assert [row[2:] for row in collect_tuples(table.read())] == [
        (1, 0.75, 1, 1),
        (0, None, 1, 1),
    ]
    assert table.table.read(second_day_partitions).inputFiles() == files_before


def test_backfill_encodes_each_text_once(spark, odd_dir, tmp_path):
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingEncoder:
        width = STAND_IN_ENCODER.width

        def load(self, max_tokens):
            encode = STAND_IN_ENCODER.load(max_tokens)
            return lambda texts: encoded_count.add(len(texts)) or encode(texts)

    rows = generate_edge_case_tables()["scraped_articles"]
    subset_df, full_df = (
        make_input_df(spark, "scraped_articles", batch) for batch in (rows[:100], rows)
    )
    store = EmbeddingStore(spark, tmp_path, CountingEncoder())
    counts = [
        store.backfill(articles_df) for articles_df in (subset_df, full_df, full_df)
    ]
    assert counts[2] == 0 and collect_tuples(
        store.read().groupBy("run_no").count()
    ) == [(1, counts[0]), (2, counts[1])]
    assert encoded_count.value == sum(counts)
    expected = plans.embed_unique_articles(spark, odd_dir).join(
        plans.article_dedup(spark, odd_dir), "article_no"
    )
    assert_same_rows(
        store.read().drop("text_hash", "run_no"),
        expected.select("first_scrape_id", "embedding"),
    )


def test_interrupted_backfill_commits_nothing_and_different_encoder_is_rejected(
    spark, tmp_path
):
    articles_df = make_input_df(
        spark, "scraped_articles", [{"scrape_id": 1, "article_text": "text"}]
    )
    store = EmbeddingStore(spark, tmp_path, STAND_IN_ENCODER)
    with stopping_before_commit():
        store.backfill(articles_df)
    assert store.read().count() == 0
    assert store.backfill(articles_df) == 1 and store.read().first().run_no == 1
    for other_encoder in (
        HashedWords(8),
        OnnxTransformer("model.onnx", "tokenizer.json", STAND_IN_ENCODER.width),
    ):
        with pytest.raises(ValueError, match="was written with"):
            EmbeddingStore(spark, tmp_path, other_encoder)
