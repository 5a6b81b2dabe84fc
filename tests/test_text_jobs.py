"""Tests for the stem-based jobs against reference counts computed in plain Python."""

from collections import Counter
from itertools import islice, product
from string import ascii_lowercase

import pandas as pd
import pytest
import regex

from tests.plain_stemmer import stem
from tests.support import (
    LARGE_SCALE_CONF,
    JobResults,
    recorded_plans,
    settings,
    run_duckdb_query,
    run_reference_query,
    collect_tuples,
    write_inputs,
    read_csv_output,
)
from tickerpress import plans
from tickerpress.operators.terms import stem_tokens
from tickerpress.sources import wide_csv

JOBS = [
    "term_matrix_wide_export",
    "headline_term_matrix",
    "headline_document_frequency",
    "headline_sparse_vectors",
    "speech_term_matrix",
    "vocabulary_stems",
]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def jobs(spark, data_dir, odd_dir, tmp_path_factory):
    with settings(spark, LARGE_SCALE_CONF if data_dir == odd_dir else {}):
        return JobResults(spark, data_dir, tmp_path_factory.mktemp("text"), JOBS)


def headline_words(data_dir: str) -> list[tuple[int, str]]:
    tokens_pdf = run_reference_query("headline_tokens", data_dir)
    return list(zip(tokens_pdf.document_id, tokens_pdf.word))


def speech_words(data_dir: str) -> list[tuple[int, str]]:
    stop_words = set(run_duckdb_query("FROM stop_words", data_dir)["word"].to_pylist())
    texts_pdf = run_reference_query("speech_clean_text", data_dir).dropna()
    words = (
        (row.doc_id, word)
        for row in texts_pdf.itertuples()
        for word in regex.findall(r"[\pL\pM]+", row.clean_text)
    )
    return [(doc_id, word) for doc_id, word in words if word not in stop_words]


def matrix(
    words: list[tuple[int, str]], min_doc_freq: int = 1
) -> list[tuple[int, str, int]]:
    term_counts = Counter((doc_id, stem(word)) for doc_id, word in words)
    doc_freq = Counter(term for _, term in term_counts)
    return sorted(
        (doc_id, term, n)
        for (doc_id, term), n in term_counts.items()
        if doc_freq[term] >= min_doc_freq
    )


def test_headline_term_matrix(jobs, data_dir):
    expected = matrix(headline_words(data_dir), 3)
    assert jobs.rows("headline_term_matrix") == expected
    assert len(jobs.written("headline_term_matrix", "headline_tokens_pruned")) == sum(
        n for *_, n in expected
    )


def test_headline_document_frequency(jobs, data_dir):
    counts_by_term = pd.DataFrame(matrix(headline_words(data_dir))).groupby(1)[2]
    expected = [
        (term, len(counts), counts.sum(), len(counts) >= 3)
        for term, counts in counts_by_term
    ]
    assert jobs.rows("headline_document_frequency") == expected


def test_sparse_vectors_match_term_matrix(jobs, data_dir):
    expected = matrix(headline_words(data_dir), 3)
    terms = sorted({term for _, term, _ in expected})
    vectors = jobs.rows("headline_sparse_vectors")
    vocabulary = jobs.detail("headline_sparse_vectors", "vocabulary").to_pydict()
    assert vocabulary == {"term_index": list(range(len(terms))), "term": terms}
    assert {size for _, size, *_ in vectors} == {len(terms)}
    assert [
        (doc_id, terms[i], n)
        for doc_id, _, indices, counts in vectors
        for i, n in zip(indices, counts)
    ] == expected


def test_speech_term_matrix(jobs, data_dir):
    assert jobs.rows("speech_term_matrix") == matrix(speech_words(data_dir))
    output_pdf = jobs.written("speech_term_matrix", "speech_tokens").to_pandas()
    tokens_pdf = output_pdf.sort_values(["doc_id", "passage_no", "pos"])
    expected_tokens = sorted(speech_words(data_dir), key=lambda token: token[0])
    assert list(zip(tokens_pdf.doc_id, tokens_pdf.word, tokens_pdf.term)) == [
        (*token, stem(token[1])) for token in expected_tokens
    ]


def test_vocabulary_stems(jobs, data_dir):
    headline_counts, speech_counts = (
        Counter(word for _, word in load_words(data_dir))
        for load_words in (headline_words, speech_words)
    )
    expected = sorted(
        (word, stem(word), headline_counts[word], speech_counts[word])
        for word in headline_counts | speech_counts
    )
    assert jobs.rows("vocabulary_stems") == expected


def expected_term_counts(csv_dir) -> list[tuple[int, str, int]]:
    term_counts = read_csv_output(csv_dir, dtype=int).pipe(
        lambda wide_pdf: wide_pdf.set_index(wide_pdf.columns[0]).stack()
    )
    return sorted((doc_id, term, n) for (doc_id, term), n in term_counts.items() if n)


def test_wide_export_round_trips_both_term_matrices(jobs, data_dir):
    export_stats = {row.matrix: row for row in jobs.rows("term_matrix_wide_export")}
    expected = {
        "headline": matrix(headline_words(data_dir), 3),
        "speech": matrix(speech_words(data_dir)),
    }
    for name, term_counts in expected.items():
        doc_ids, terms, counts = zip(*term_counts)
        assert (
            expected_term_counts(
                jobs.folder / "term_matrix_wide_export" / f"{name}_matrix_csv"
            )
            == term_counts
        )
        assert export_stats[name][2:] == (
            len(set(doc_ids)),
            len(set(terms)),
            len(term_counts),
            sum(counts),
        )


def test_wide_export_writes_header_to_every_part_file(spark, tmp_path, monkeypatch):
    term_counts = sorted({(n % 11, "abcdefg"[n % 7], n) for n in range(1, 40)})
    df = spark.createDataFrame(term_counts, "doc bigint, term string, n bigint")
    monkeypatch.setattr(wide_csv, "_TERMS_PER_PIECE", 2)
    monkeypatch.setattr(wide_csv, "_COPIES_PER_ROW", 3)
    with recorded_plans(spark) as query_plans:
        stats_df = wide_csv.write_wide_csv(
            df, "doc", f"{tmp_path}/wide", "none", rows_per_file=3
        )
    assert stats_df.first().n_files == len(list(tmp_path.glob("wide/part-*"))) == 4
    assert expected_term_counts(tmp_path / "wide") == term_counts
    assert "SinglePartition" not in query_plans[-1] and not stats_df.inputFiles()


@pytest.mark.parametrize("job", [plans.headline_term_matrix, plans.speech_term_matrix])
def test_corpus_is_tokenized_once_even_without_broadcasts(spark, odd_dir, job):
    with settings(spark, LARGE_SCALE_CONF), recorded_plans(spark) as query_plans:
        job(spark, odd_dir)
    assert "".join(query_plans).count("regexp_extract_all") == 1


def test_speech_term_matrix_handles_large_stop_word_list(spark, tmp_path):
    rows = [("a.csv", 1, [{"col_name": "said", "cell_text": "ba be zzz"}])]
    stop_words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 30_000)
    ] + ["be"]
    data_dir = write_inputs(
        tmp_path, {"speech_rows": rows, "stop_words": [(word,) for word in stop_words]}
    )
    assert collect_tuples(plans.speech_term_matrix(spark, data_dir)) == [
        (1, "ba", 1),
        (1, "zzz", 1),
    ]


def test_sparse_vectors_support_mllib_vector_type(spark, odd_dir, tmp_path):
    for row in plans.headline_sparse_vectors(
        spark, odd_dir, tmp_path, for_mllib=True
    ).collect():
        assert (list(row.features.indices), list(row.features.values)) == (
            row.term_indices,
            row.term_counts,
        )


def test_stem_tokens_accepts_custom_stem_lookup(spark):
    tokens_df = spark.createDataFrame([("mice",), ("duties",)], ["word"])
    stems_df = spark.createDataFrame([("mice", "mouse")], ["word", "stem"])
    assert collect_tuples(stem_tokens(tokens_df, stems=stems_df)) == [
        ("duties", "duties"),
        ("mice", "mouse"),
    ]
