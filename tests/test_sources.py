"""Tests for readers, writers and payload parsers. Malformed payloads and edge-case strings are synthetic."""

import codecs
import os
import random
import time
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_input_df,
    make_input_table,
    recorded_plans,
    settings,
    run_reference_query,
    collect_tuples,
    write_inputs,
)
from tickerpress import plans, scratch
from tickerpress.scratch import new_scratch_path, get_shared_folder
from tickerpress.sources.files import read_csv, read_table, write_table
from tickerpress.sources.news_responses import ingest_responses
from tickerpress.sources.sentiment_files import daily_sentiment_by_file, resolve_columns
from tickerpress.sources.tables import SchemaError, load_table

NOW = datetime(2024, 1, 1)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        '"',
        '""',
        "\\",
        ",",
        "\n",
        "\r\n",
        "\r",
        "\t",
        " ",
        "#",
        "NA",
        "null",
        "é",
        "😀",
        "\ufeff",
        "\x00",
        "x",
    ]

    def random_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 4)))
        )

    rows = [(random_text(), random_text(), random_text()) for _ in range(4000)] + [
        (None, None, None),
        ("long\n" * 100_000, "", None),
    ]
    df = spark.createDataFrame(rows, "`a b` string, `c (d)` string, e string")
    write_table(df, str(tmp_path / "csv"), "csv")
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), df)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_table_overwrites_existing_table(spark, tmp_path, file_format):
    path = str(tmp_path / "new" / "table")
    schema = "n bigint, x double, at timestamp_ntz, day date"
    for rows in (
        [(1, 0.5, NOW, None)] * 9,
        [(2, 1e-300, datetime(2024, 3, 10, 2, 30, 0, 1), NOW.date())],
        [],
    ):
        write_table(spark.createDataFrame(rows, schema), path, file_format)
        assert collect_tuples(read_table(spark, path, schema, file_format)) == rows


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_csv_accepts_bom_and_crlf_and_rejects_header_mismatch(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_bytes(
        codecs.BOM_UTF8 + b'Publish date,Sentiment\r\n2024-01-01,"0.5"\r\n,\r\n'
    )
    scores_df = read_csv(spark, str(path), "`Publish date` date, Sentiment double")
    assert collect_tuples(scores_df) == [(None, None), (NOW.date(), 0.5)]
    with pytest.raises(SchemaError, match="is headed"):
        read_csv(spark, str(path), "Sentiment double, `Publish date` date")


def test_schema_error_names_missing_or_mistyped_column(spark, tmp_path):
    spark.createDataFrame([("A", "company")], ["symbol", "kind"]).write.parquet(
        f"{tmp_path}/tracked_symbols.parquet"
    )
    spark.createDataFrame([(1,)], ["word"]).write.parquet(
        f"{tmp_path}/stop_words.parquet"
    )
    with pytest.raises(SchemaError, match="lacks the column.* display_name"):
        load_table(spark, str(tmp_path), "tracked_symbols")
    with pytest.raises(SchemaError, match="word as bigint"):
        load_table(spark, str(tmp_path), "stop_words")


def test_rerun_without_output_dir_overwrites_output_for_same_input(spark, tmp_path):
    def run_export(data_dir: str, close_price: float):
        pq.write_table(
            make_input_table("company_bars", [(1, "A", NOW, 1, 1, 1, close_price)]),
            f"{data_dir}/company_bars.parquet",
        )
        history_df = plans.bars_chronological_export(spark, data_dir)
        assert [row.close_price for row in history_df.collect()] == [close_price]
        return os.path.dirname(history_df.inputFiles()[0])

    (tmp_path / "other").mkdir()
    assert (
        run_export(str(tmp_path), 1.0)
        == run_export(f"{tmp_path}/", 2.0)
        != run_export(f"{tmp_path}/other", 3.0)
    )


def test_scratch_dir_uses_session_config_and_requires_checkpoint_dir_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(get_shared_folder(spark))
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/all/"}, sparkContext=context
            )
        )
        == "/all"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_with_metrics_falls_back_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(3) or {}))
    assert scratch.materialize_with_metrics(spark.range(4), total=F.sum("id"))[1] == {
        "total": 6
    }


def test_sentiment_columns_are_resolved_by_name(spark, tmp_path):
    assert resolve_columns(["Updated", "Publish date", "a SENTIMENT", "sentiment"]) == (
        "Publish date",
        "a SENTIMENT",
    )
    for header in (["day", "sentiment"], ["date", "score"]):
        with pytest.raises(SchemaError, match="has no"):
            resolve_columns(header)
    (tmp_path / "a.csv").write_text(
        "sentiment_score,Date\n1,2024-01-01\n3,2024-01-01\nNaN,2024-01-01\n5,\n"
    )
    stats_df = daily_sentiment_by_file(spark, {"a": str(tmp_path / "a.csv")})
    assert collect_tuples(stats_df) == [("a", NOW.date(), 2, pytest.approx(2**0.5), 2)]


def test_invalid_downloads_and_lines_are_quarantined_with_reason(spark, tmp_path):
    lines = [
        "Datetime,Close,High,Low,Open,Volume",
        "2024-01-01 00:00:00-05:00,4,5,x,2,7",
        "soon,1,1,1,1,1",
        "cut,1",
    ]
    payloads = {
        "OK": "\r\n".join(lines),
        "NULL": None,
        "EMPTY": "\n",
        "ERROR": "<html>busy</html>",
    }
    downloads = [
        (n, symbol, NOW, payload)
        for n, (symbol, payload) in enumerate(payloads.items())
    ]
    bars_df = plans.hourly_bars_ingest(
        spark, write_inputs(tmp_path / "in", {"price_downloads": downloads}), tmp_path
    )
    assert collect_tuples(bars_df) == [("OK", NOW, 2, 5, None, 4, 7, 0)]
    failed_df = spark.read.parquet(f"{tmp_path}/failed_downloads").select(
        "symbol", "reason"
    )
    assert dict(collect_tuples(failed_df)) == {
        "NULL": "no payload",
        "EMPTY": "empty payload",
        "ERROR": "unknown header",
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines").select(
        "line", "reason"
    )
    assert dict(collect_tuples(rejected_df)) == {
        lines[2]: "invalid time",
        lines[3]: "wrong number of fields",
    }


def test_ingest_responses_requires_valid_json_object_with_articles_list(spark):
    valid = (
        '{"articles": [{"title": "caf\\u00e9", "source": "not an object"}, null, 3]}'
    )
    malformed = [
        valid[:-1],
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        "",
        None,
    ]
    cases = [
        *((200, payload) for payload in malformed),
        (200, "{}"),
        (503, valid),
        (None, valid),
        (200, valid),
    ]
    responses = [
        (n, "en", NOW, status, payload) for n, (status, payload) in enumerate(cases)
    ]
    headlines_df, failed_df = ingest_responses(
        make_input_df(spark, "news_responses", responses * 2)
    )
    assert collect_tuples(headlines_df.select("document_id", "title")) == [
        (1, "café"),
        (2, None),
        (3, None),
    ]
    reasons = (
        ["malformed payload"] * len(malformed)
        + ["no articles list"]
        + ["status is not 200"] * 2
    )
    assert collect_tuples(failed_df) == [
        (n, "en", reason) for n, reason in enumerate(reasons)
    ]


def test_speech_export_round_trips_and_lists_unreadable_files(spark, odd_dir, tmp_path):
    documents_df = plans.speech_documents(spark, odd_dir, tmp_path)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/speech_documents_csv", documents_df.schema),
        documents_df,
    )
    assert dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/unreadable_speech_files").drop("doc_id")
        )
    ) == {
        "notes.docx": "unsupported file type",
        "upper.CSV": "unsupported file type",
        "rollcall none.csv": "no text column",
    }


def test_wide_price_tables_have_five_columns_per_symbol(spark, odd_dir, tmp_path):
    plans.world_index_table(spark, odd_dir, tmp_path)
    columns = pq.read_table(tmp_path / "world_indices").column_names
    assert len(columns) == 21 and {
        "A & B. 500_Open",
        "Mute_Volume",
        "Été 40 (^TWO)_Low",
    } < set(columns)
    assert pq.read_table(tmp_path / "indices_without_quotes")["symbol"].to_pylist() == [
        "^MUTE"
    ]

    wide_pdf = (
        plans.hourly_company_table(spark, odd_dir, tmp_path)
        .toPandas()
        .set_index("bar_time")
        .sort_index()
    )
    long_pdf = run_reference_query("hourly_bars_ingest", odd_dir).query(
        "symbol != 'OTHER'"
    )
    closes_pdf = long_pdf.pivot(
        index="bar_time", columns="symbol", values="close_price"
    )
    assert (
        wide_pdf["B_2.X_close"].fillna(-99).tolist()
        == closes_pdf["B_2.X"].fillna(-99).tolist()
    )
    assert (
        wide_pdf.shape[1] == 5 * long_pdf.symbol.nunique()
        and "NONE_open" not in wide_pdf
    )
    assert (
        "NONE"
        in pq.read_table(tmp_path / "hourly_company_table_companies_without_bars")[
            "symbol"
        ].to_pylist()
    )


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        (plans.news_price_panel_4h, "news_price_panel_4h", "block_start"),
        (plans.bars_chronological_export, "bar_history", "row_no"),
        (plans.world_index_table, "world_indices", "bar_time"),
    ],
)
def test_files_are_written_in_time_order(spark, odd_dir, tmp_path, job, table, order):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job(spark, odd_dir, tmp_path)
    part_files = sorted((tmp_path / table).glob("part-*"))
    values = [
        value
        for part_file in part_files
        for value in pq.read_table(part_file)[order].to_pylist()
    ]
    assert len(part_files) > 1 and values == sorted(values)


def test_downloads_are_parsed_once(spark, odd_dir):
    with recorded_plans(spark) as query_plans:
        plans.hourly_bars_ingest(spark, odd_dir)
    assert "".join(query_plans).count("FileScan") == 1


def test_headlines_are_exported_and_failed_responses_written(spark, tmp_path):
    payload = '{"articles": [{"title": "a, \\"b\\"\\nc", "publishedAt": "2024-01-01T00:00:00Z"}]}'
    responses = [(1, "en", NOW, 200, payload), (2, "fr", NOW, 500, payload)]
    headlines_df = plans.headline_ingest(
        spark, write_inputs(tmp_path / "in", {"news_responses": responses}), tmp_path
    )
    (exported,) = read_csv(
        spark, f"{tmp_path}/headlines_csv", headlines_df.schema
    ).collect()
    assert (exported.document_id, exported.title, exported.published_at) == (
        1,
        'a, "b"\nc',
        NOW,
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/failed_responses")) == [
        (2, "fr", "status is not 200")
    ]
