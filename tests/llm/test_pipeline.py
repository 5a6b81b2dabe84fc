"""Test the corpus pipeline end to end and stage by stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    mutate_words,
    add_conflicting_columns,
    write_documents,
)
from tests.llm.test_tokens import encode_with_reference

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_removes_injected_duplicates_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        generate_text(rng, 120, ["ba ko ri su ne", "zé ñu ox al im"][doc_id % 2])
        for doc_id in range(60)
    ]
    texts = [
        *clean,
        None,
        "12345",
        clean[0],
        clean[1].replace(" ", "\n "),
        mutate_words(rng, clean[2], 1),
    ]
    rows = [
        (doc_id, text, "ab"[doc_id % 2], "xyz"[doc_id % 3], 0)
        for doc_id, text in enumerate(texts)
    ]
    result = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows), f"{tmp_path}/out"
    ).collect()

    def read_stage_ids(stage: str) -> list[int]:
        table = pq.read_table(tmp_path / "out" / stage)
        assert table.column_names == COLUMNS and {
            tuple(row.values()) for row in table.to_pylist()
        } <= set(rows)
        return sorted(table["doc_id"].to_pylist())

    assert read_stage_ids("language_id") == [*range(60), 62, 63, 64]
    assert read_stage_ids("exact_dedup") == [*range(60), 64]
    assert read_stage_ids("near_dedup") == list(range(60))
    mixed_ids = read_stage_ids("source_mix")
    assert [
        {mixed_ids.count(doc_id) for doc_id in range(source_idx, 60, 3)}
        for source_idx in range(3)
    ] == [{0, 1}, {1}, {1, 2}]
    assert sorted((row.doc_id, row.token_ids) for row in result) == [
        (doc_id, encode_with_reference(texts[doc_id])) for doc_id in mixed_ids
    ]
    assert all(row.lossless for row in result)


@pytest.mark.parametrize(
    ("stage", "count"), [*zip(corpus_pipeline.STAGES, [12, 9, 21, 21, 21])]
)
def test_stage_handles_edge_case_rows(spark, stage, count):
    name, stage_fn = stage
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 100_000)]
    rows = [(doc_id, text, "xx") for doc_id, text in enumerate(texts)] * 2 + [
        (None,) * 5
    ]
    result = stage_fn(
        spark,
        add_conflicting_columns(
            documents(spark, rows), "token_ids", "n_tokens", "score"
        ),
        "unused",
    )
    assert result.count() == count and (
        result.columns == COLUMNS or name == "bpe_encoding"
    )


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0
