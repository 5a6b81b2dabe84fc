"""Test the jobs end to end on the sample corpus and on an empty corpus."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import run_reference_query, write_documents
from tests.llm.test_line_dedup import within
from tests.llm.test_tokens import encode_with_reference
from tests.support import assert_same_rows, recorded_plans
from tickerpress.concurrency import map_concurrently
from tickerpress.llm import jobs

JVM_ONLY_JOBS = [
    jobs.license_report,
    jobs.source_mix,
    jobs.exact_duplicate_groups,
    jobs.texts_without_repeated_lines,
]
PYTHON_WORKER_JOBS = [
    jobs.near_duplicate_components,
    jobs.spot_signature_classes,
    jobs.bpe_round_trip,
    jobs.language_predictions,
    jobs.token_count_report,
    jobs.quality_predictions,
]


def run(spark, data_dir, job_fns):
    with recorded_plans(spark) as plans:
        tables = map_concurrently(
            spark, lambda job: job(spark, data_dir).toArrow(), job_fns
        )
    return {job.__name__: table for job, table in zip(job_fns, tables)}, "\n".join(
        plans
    )


@pytest.fixture(scope="module")
def runs(spark, medium_dir):
    return run(spark, medium_dir, JVM_ONLY_JOBS), run(
        spark, medium_dir, PYTHON_WORKER_JOBS
    )


@pytest.fixture(scope="module")
def tables(runs):
    return runs[0][0] | runs[1][0]


@pytest.fixture(scope="module")
def beside_documents(tables, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    return lambda name: docs.merge(
        tables[name].to_pandas(),
        "outer",
        "doc_id",
        suffixes=("", "_new"),
        validate="1:1",
    )


def test_plans_avoid_cross_joins_and_jvm_only_jobs_avoid_python(runs):
    (_, jvm_plans), (_, python_plans) = runs
    assert not [
        operator
        for operator in ("EvalPython", "Pandas", "Arrow")
        if operator in jvm_plans
    ]
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
        if operator in jvm_plans + python_plans
    ]


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "exact_duplicate_groups"]
)
def test_duplicates_match_reference_query(tables, medium_dir, name):
    assert_same_rows(tables[name], run_reference_query(name, medium_dir))


def test_tokens_match_reference_tokenizer(beside_documents):
    counts = beside_documents("token_count_report")
    for row, count_row in zip(
        beside_documents("bpe_round_trip").itertuples(), counts.itertuples()
    ):
        ids = encode_with_reference(row.text)
        text_bytes = row.text.encode()
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(
            text_bytes
        ).hexdigest() and row.n_tokens == len(ids)
        assert (count_row.n_bytes, count_row.n_tokens, count_row.over_limit) == (
            len(text_bytes),
            len(ids),
            len(ids) > 512,
        )


def test_language_accuracy_on_held_out_set(beside_documents):
    held_out = beside_documents("language_predictions").query("held_out")
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_quality_per_class_recall_on_held_out_set(beside_documents, medium_dir):
    rows = beside_documents("quality_predictions").merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    is_correct = (rows.predicted == rows.quality)[rows.held_out]
    assert is_correct.groupby(rows.quality).mean().min() >= 0.9


def test_source_mix_samples_whole_documents_and_approximates_targets(beside_documents):
    rows = beside_documents("source_mix")
    assert (rows["size"] == rows.text.str.split().str.len()).all()
    assert (abs(rows.taken / rows["size"] - rows.target / rows.source_size) < 1).all()
    assert rows.groupby("source").target.first().sum() == pytest.approx(
        rows["size"].sum()
    )
    assert (
        rows.taken.sum() == pytest.approx(rows["size"].sum(), rel=0.1)
        and not (rows.taken % rows["size"]).any()
    )


def test_detects_licenses_without_false_positives(beside_documents):
    rows = beside_documents("license_report")
    assert (
        (rows.license != "none") == rows.text.str.contains("Licens|rights reserved")
    ).all()
    assert set(rows.license) == {
        "none",
        "mit",
        "apache",
        "gpl",
        "cc-by-nc",
        "proprietary",
    }


def test_line_dedup_leaves_unique_lines_and_only_drops_lines_within_one_edit(
    beside_documents,
):
    rows = beside_documents("texts_without_repeated_lines")
    before, after = (
        [line for text in texts for line in map(str.strip, text.split("\n")) if line]
        for texts in (rows.text, rows.text_new)
    )
    assert len(after) == len(set(after))
    for line in set(before) - set(after):
        assert any(
            within(line, other, 1)
            for other in before
            if abs(len(other) - len(line)) < 2 and other != line
        )


def test_empty_corpus_returns_empty_tables_with_same_columns(spark, tables, tmp_path):
    empty_tables, _ = run(
        spark, write_documents(tmp_path, []), JVM_ONLY_JOBS + PYTHON_WORKER_JOBS
    )
    assert {
        name: (len(table), table.column_names) for name, table in empty_tables.items()
    } == {name: (0, table.column_names) for name, table in tables.items()}
