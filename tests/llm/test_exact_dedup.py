"""Test exact deduplication and its hash index against a dictionary-based reference."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    normalize_whitespace,
    add_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, settings
from tickerpress.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)

RNG = random.Random(1)
LONG_TEXT = generate_text(RNG, 200_000)
WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \n b",
    " a b",
    "a b ",
    "A b",
    "a\u00a0b",
    "a\x0bb",
    "\n",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + ".",
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS + WHITESPACE_VARIANTS, -3),
    (None, "a b"),
    (None, "alone"),
    (70, "x"),
    (70, "x"),
    (70, "y"),
]


def expected_duplicates(rows, among=None):
    ids_by_text = defaultdict(list)
    for doc_id, text in among or rows:
        ids_by_text[normalize_whitespace(text)].append(doc_id)

    def build_expected_row(doc_id, text):
        canonical_id = min(
            (other_id for other_id in ids_by_text[text] if other_id is not None),
            default=None,
        )
        return (
            doc_id,
            canonical_id,
            len(ids_by_text[text]),
            doc_id == canonical_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )

    return sort_rows(
        build_expected_row(doc_id, normalize_whitespace(text)) for doc_id, text in rows
    )


def test_handles_edge_case_rows(spark):
    assert sort_rows(
        find_exact_duplicates(
            add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        ).collect()
    ) == expected_duplicates(EDGE_CASE_ROWS)


def test_hash_collisions_are_chained_and_resolved_by_content(spark, tmp_path):
    index, results = HashIndex(spark, key_bits=2).insert(
        documents(spark, EDGE_CASE_ROWS), f"{tmp_path}/index"
    )
    assert sort_rows(results.collect()) == expected_duplicates(EDGE_CASE_ROWS)
    chains = (
        index.entries()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("chain")))
        .collect()
    )
    assert len(chains) <= 4 and all(
        positions == list(range(1, len(positions) + 1)) for _, positions in chains
    )


def test_index_directory_doubles_when_buckets_overflow(spark, tmp_path):
    texts = [generate_text(RNG, 10) for _ in range(400)]
    first_batch = list(enumerate(texts[:60], 1000))
    second_batch = list(enumerate(texts[30:] + ["hot"] * 300))
    small_index, _ = HashIndex(spark).insert(
        documents(spark, first_batch), f"{tmp_path}/1", bucket_bytes=8000
    )
    with settings(spark, LARGE_SCALE_CONF):
        reopened = HashIndex.open(spark, f"{tmp_path}/1")
        large_index, results = reopened.insert(
            documents(spark, second_batch), f"{tmp_path}/2", bucket_bytes=8000
        )
        assert sort_rows(results.collect()) == expected_duplicates(
            second_batch, among=first_batch + second_batch
        )
    assert 0 < small_index.depth < large_index.depth and len(
        large_index.directory
    ) == 2**large_index.depth > len(large_index.buckets)
    assert small_index.entries().count() == 60
    for entry in (
        large_index.entries().select("key", F.input_file_name().alias("file")).collect()
    ):
        assert (
            f"{large_index.buckets[large_index.directory[entry.key >> 63 - large_index.depth]].path}/"
            in entry.file
        )
    assert (
        large_index.entries()
        .groupBy(F.input_file_name())
        .sum("size")
        .agg(F.max("sum(size)"))
        .first()[0]
        <= 8000
    )

    latest_index, result = large_index.insert(
        documents(spark, [(-1, "hot")]), f"{tmp_path}/3", bucket_bytes=8000
    )
    assert (
        result.first()[:4] == (-1, -1, 301, True)
        and len(set(large_index.buckets) - set(latest_index.buckets)) == 1
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and conflicting_columns_preserved(deduped)
    rows = [row[:2] for row in deduped.collect()]
    assert set(rows) <= set(EDGE_CASE_ROWS)
    assert sort_rows(row[::4] for row in expected_duplicates(rows)) == sort_rows(
        {row[::4] for row in expected_duplicates(EDGE_CASE_ROWS) if row[3]}
    )


def test_keeps_unique_text_that_shares_id_with_duplicate(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
    ]
    with settings(spark, LARGE_SCALE_CONF):
        deduped = drop_exact_duplicates(
            spark.createDataFrame(rows, "key int, body string"), "key", "body"
        ).collect()
    assert sorted(row[::-1] for row in deduped) == [
        ("a", 1),
        ("b", 2),
        ("c", None),
        ("d", 3),
    ]
