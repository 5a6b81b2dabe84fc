"""Tests for BPE encoding, decoding and token counting, using the tokenizers library as the reference."""

import dataclasses
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tickerpress.llm import bpe
from tickerpress.llm.token_counts import (
    TokenLengthTable,
    count_tokens,
    build_token_length_table,
)
from tickerpress.llm.vocabulary import DEFAULT_FILE, Vocabulary

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
LIBRARY = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_FILE))
VOCABULARY = Vocabulary.load()
FORCED_BOUNDARIES = bpe.find_forced_boundaries(VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *"'stmdaé1² !\n\t\u00a0\u3000\x1c日😀",
    "re",
    "ve",
    "ll",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
    " the",
]


def encode_with_reference(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def encode_with_bpe(texts: list[str]) -> list[list[int]]:
    return (
        bpe._encode(pa.array(texts, pa.string()), VOCABULARY, FORCED_BOUNDARIES)
        .to_lists()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        "a" * 100_001,
        " " * 5000,
        generate_text(rng, 3000).replace(" ", ""),
    ]
    return [*enumerate(texts), (None, "twice"), (None, "twice")]


@search_settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
            st.text(),
        ),
        max_size=8,
    )
)
def test_batch_encoding_matches_reference(texts):
    assert encode_with_bpe(texts) == [encode_with_reference(text) for text in texts]


def test_all_vocabulary_tokens_and_concatenations_match_reference():
    tokens = [
        LIBRARY.decode([token_id], skip_special_tokens=False)
        for token_id in range(LIBRARY.get_vocab_size())
    ]
    texts = [
        "".join(tokens[start : start + size])
        for size in (1, 7)
        for start in range(0, len(tokens), size)
    ]
    assert encode_with_bpe(texts) == [
        encoded.ids for encoded in LIBRARY.encode_batch(texts, add_special_tokens=False)
    ]


def test_boundaries_are_forced_only_between_bytes_that_share_no_token():
    token_byte_pairs = {
        256 * a + b
        for token in VOCABULARY.tokens.to_pylist()
        for a, b in zip(token, token[1:])
    }
    assert (
        set(np.flatnonzero(~FORCED_BOUNDARIES)) == token_byte_pairs
        and FORCED_BOUNDARIES[256 * ord("q") + ord("Z")]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip_is_lossless(spark, rows, packed):
    docs_df = add_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result_df = bpe.decode(bpe.encode(docs_df, VOCABULARY, packed=packed), VOCABULARY)
    assert (
        result_df.columns == docs_df.columns
        and "Exchange" not in result_df._jdf.queryExecution().toString()
    )
    actual_rows = result_df.collect()
    assert sort_rows(row[:2] for row in actual_rows) == sort_rows(
        rows
    ) and conflicting_columns_preserved(result_df.drop("token_ids", "decoded"))
    for row in actual_rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == encode_with_reference(row.text) and row.decoded == (
            row.text or ""
        )


def test_verification_detects_lossy_vocabulary(spark):
    lossy_vocabulary = dataclasses.replace(
        VOCABULARY, byte_ids=VOCABULARY.byte_ids[list(bytes(range(256)).lower())]
    )
    verified_df = bpe.encode_and_verify(
        documents(spark, enumerate(["calm", "LOUD", None])), lossy_vocabulary
    )
    assert [row.lossless for row in sorted(verified_df.collect())] == [
        True,
        False,
        True,
    ]


def test_decoding_invalid_id_sequences_matches_reference(spark):
    rng = random.Random(2)
    id_sequences = [[rng.randrange(256) for _ in range(6)] for _ in range(300)] + [
        [50256, 99_999, 64],
        [],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [
        LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "a"]
    assert [row.decoded for row in bpe.decode(df, VOCABULARY).collect()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(TOKENIZER_DIR / "word_bpe_49k.json")


@pytest.mark.parametrize(
    ("entries", "cache_entries"), [(0, 0), (20, 5), (100_000, 100_000)]
)
def test_token_counts_are_independent_of_table_and_cache_size(
    spark, rows, entries, cache_entries
):
    docs_df = add_conflicting_columns(documents(spark, rows), "n_tokens")
    counts_df = count_tokens(
        docs_df,
        build_token_length_table(docs_df, VOCABULARY, entries),
        cache_entries=cache_entries,
    )
    assert (
        "Exchange" not in counts_df._jdf.queryExecution().toString()
        and conflicting_columns_preserved(counts_df)
    )
    expected = [(doc_id, len(encode_with_reference(text))) for doc_id, text in rows]
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )


def test_length_table_keeps_most_frequent_pretokens_across_partitions(spark):
    docs_df = documents(
        spark, [(doc_id, f" common common wordy {doc_id}") for doc_id in range(100)]
    ).repartition(5)
    assert build_token_length_table(
        docs_df, VOCABULARY, entries=2
    ).pretokens.to_pylist() == [b" common", b" wordy"]


def test_length_table_returns_lengths_for_hits_and_zero_for_misses():
    words = [f" w{'abcdefghij'[n % 10] * (n // 10)}".encode() for n in range(10, 600)]
    lengths = TokenLengthTable(pa.array(words[::2]), VOCABULARY).lengths(
        pa.array(words, pa.large_binary())
    )
    assert (
        lengths[::2].tolist()
        == [len(encode_with_reference(word.decode())) for word in words[::2]]
        and not lengths[1::2].any()
    )
