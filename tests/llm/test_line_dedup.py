"""Test line deduplication against a brute-force all-pairs edit distance comparison."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, settings, collect_tuples
from tickerpress.llm.line_dedup import dedup_lines


def within(a: str, b: str, max_edits: int) -> bool:
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a == b or (
        max_edits > 0
        and any(
            within(*pair, max_edits - 1)
            for pair in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
        )
    )


def expected_deduplicated_texts(rows, max_edits):
    seen_lines = []
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\v\f\r")
            fuzzy_matches = (
                within(stripped, other, max_edits)
                for other in seen_lines
                if min(len(stripped), len(other)) > max_edits
            )
            if stripped not in seen_lines and not any(fuzzy_matches):
                kept_lines.append(line)
            seen_lines += [stripped] * bool(stripped)
        yield doc_id, "\n".join(kept_lines), text.count("\n") + 1, text.count(
            "\n"
        ) + 1 - len(kept_lines)


def add_typos(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, len(line) // 2, len(line) - 1, len(line), rng.randrange(len(line))]
        )
        line = (
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def result(docs, **options):
    return dedup_lines(docs, **options).select("doc_id", "text", "n_lines", "n_removed")


@pytest.mark.parametrize(
    ("max_edits", "values"), [(0, {}), (1, LARGE_SCALE_CONF), (2, {})]
)
def test_removes_only_lines_within_max_edits_of_an_earlier_line(
    spark, max_edits, values
):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abé ", k=size))
        for size in (9, 10, 11, 16, 17, 18, 33, 34, 60, 120)
    ]
    originals += ["a" * 40, "ab" * 25]
    texts = [
        "\n".join(add_typos(rng, line) for line in rng.choices(originals, k=6))
        for _ in range(70)
    ]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts))
    with settings(spark, values):
        assert collect_tuples(
            result(documents(spark, rows), max_edits=max_edits)
        ) == list(expected_deduplicated_texts(rows, max_edits))


def test_deduplicates_short_lines_and_keeps_blank_lines(spark):
    rows = [(1, "Home\n\n*\nOK"), (2, " Home\n\n \t\n*\nHome!\nOk\n7\n7")]
    assert collect_tuples(result(documents(spark, rows))) == [
        (1, rows[0][1], 4, 0),
        (2, "\n \t\n7", 8, 5),
    ]


@pytest.mark.parametrize(
    ("max_edits", "values"), [(0, {}), (1, LARGE_SCALE_CONF), (2, {}), (3, {})]
)
def test_short_lines_of_every_length_match_reference(spark, max_edits, values):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abcdé😀 ", k=rng.randint(0, 12))) for _ in range(300)]
    rows = [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]
    with settings(spark, values):
        assert collect_tuples(
            result(documents(spark, rows), max_edits=max_edits)
        ) == list(expected_deduplicated_texts(rows, max_edits))


def test_long_lines_are_compared_without_truncation(spark):
    line = generate_text(random.Random(1), 100_000)
    texts = [
        line,
        f"{line[:654_321]}#{line[654_321:]}",
        f"#{line[1:-1]}#",
        "the same line\n" * 50_000,
    ]
    assert [
        row[-1]
        for row in collect_tuples(result(documents(spark, enumerate(texts))), "doc_id")
    ] == [0, 1, 0, 49_999]


def test_deduplicates_thousands_of_lines_sharing_a_variant(spark):
    rows = [
        (doc_id, f"visitor {chr(0x4E00 + doc_id)} was here") for doc_id in range(3000)
    ]
    assert collect_tuples(
        result(documents(spark, rows)).where("n_removed = 0").select("doc_id")
    ) == [(0,)]


def test_handles_edge_case_rows(spark):
    line = "a repeated line"
    rows = [
        (None, f"{line}\nend"),
        (5, f" {line}\r\n\n{line}"),
        (5, f" {line}\r\n\n{line}"),
        (6, line),
        (6, "short"),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 10)]),
        "n_lines",
        "n_removed",
    )
    deduped = dedup_lines(docs)
    assert deduped.columns == docs.columns and conflicting_columns_preserved(deduped)
    expected = [
        (None, "end", 1),
        (5, f" {line}\r\n", 1),
        (5, f" {line}\r\n", 1),
        (6, "", 1),
        (6, "short", 0),
    ]
    expected += [(doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)]
    assert sort_rows(
        deduped.select("doc_id", "text", "n_removed").collect()
    ) == sort_rows(expected)


def test_raises_when_min_chars_does_not_exceed_max_edits(spark):
    with pytest.raises(ValueError, match="min_chars"):
        dedup_lines(documents(spark, []), max_edits=2, min_chars=2)
