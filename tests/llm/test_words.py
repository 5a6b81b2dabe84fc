"""Tests for vectorized word and feature operations, using plain Python as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingles
from tickerpress.llm.ragged import (
    Ragged,
    count_features,
    lengths_to_offsets,
    iter_slices,
)
from tickerpress.llm.words import shingle_sets, hash_values

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(
    st.lists(st.text("aAbÉé \n\x0b\u00a0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    sliced = pa.array(["skipped", *texts])[1:]
    hashed_sets = [
        set(hashes) for hashes in shingle_sets(sliced, width).to_lists().to_pylist()
    ]
    reference_sets = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


def test_hash_depends_on_every_byte_and_its_position():
    values = {b"\0" * length for length in range(40)}
    values |= {
        b"a" * position + b"b" + b"a" * (40 - position) for position in range(41)
    }
    values |= {
        b"12345678" + first * 8 + second * 8
        for first, second in ((b"x", b"y"), (b"y", b"x"))
    }
    assert len(set(hash_values(pa.array(sorted(values))))) == len(values)


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 7), max_size=9), min_size=1, max_size=5),
    st.sampled_from([3, 31]),
)
def test_features_are_counted_per_row(rows, bits):
    ragged = Ragged(
        np.array(sum(rows, []), np.uint64),
        lengths_to_offsets(np.array([len(row) for row in rows])),
    )
    features, counts = count_features([ragged, ragged], bits)
    actual = Counter(dict(zip(zip(features.owners(), features.values), counts)))
    assert actual == Counter(
        (row_index, feature)
        for row_index, row in enumerate(rows)
        for feature in row * 2
    )


def test_slices_respect_size_limit_without_splitting_texts():
    texts = ["x" * size for size in (10, 5000, 10, 10, 400, 400, 400)]
    chunks = list(iter_slices(pa.array(texts), 1000))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 1000 for chunk in chunks)
