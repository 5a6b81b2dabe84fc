"""Test source mixing against hand-computed targets and the resulting sample counts."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    sort_rows,
    add_conflicting_columns,
)
from tests.support import (
    LARGE_SCALE_CONF,
    evaluate_expression,
    settings,
    collect_tuples,
)
from tickerpress.llm.mixing import (
    assign_cyclic_weights,
    assign_explicit_weights,
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
    count_words,
)


def test_count_words_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    assert evaluate_expression(spark, count_words("x"), "string", texts) == [
        len((text or "").encode().split()) for text in texts
    ]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (1, "a b", None, source)
            for source in ("b", None, "B", "é", "😀", "\uffff", "b")
        ],
    )
    weighted = assign_cyclic_weights(compute_source_sizes(docs, count_words()))
    assert collect_tuples(weighted) == [
        (None, 2, 3),
        ("B", 2, 1),
        ("b", 4, 2),
        ("é", 2, 3),
        ("\uffff", 2, 1),
        ("😀", 2, 2),
    ]


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (1.0, [30, 240, 730 / 3, 1460 / 3, 0, 0]),
        (0.1, [20, 20, 20, 40, 0, 0]),
        (9.0, [30, 240, 1200, 1500, 0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, share, targets):
    sizes = spark.createDataFrame(
        zip("abcdef", [10, 80, 400, 500, 0, 10]), "source string, source_size bigint"
    )
    rates = compute_sampling_rates(
        assign_explicit_weights(sizes, {"a": 1, "b": 1, "c": 1, "d": 2, "e": 5}), share
    )
    assert [row.target for row in rates.orderBy("source").collect()] == pytest.approx(
        targets
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "array('a', 'b', null)[id % 3] AS source"
    )
    rate_by_source = {"a": 0.25, "b": 3.0, None: 1.6}
    rates = spark.createDataFrame(rate_by_source.items(), "source string, rate double")
    mixed = mix_sources(docs, rates).collect()
    for source, rate in rate_by_source.items():
        copy_counts = Counter(row.doc_id for row in mixed if row.source == source)
        assert set(copy_counts.values()) <= {int(rate), -int(-rate // 1)}
        assert copy_counts.total() / 3000 == pytest.approx(rate, abs=0.03)
    with settings(spark, LARGE_SCALE_CONF):
        assert sort_rows(
            mix_sources(docs.repartition(7), rates).collect()
        ) == sort_rows(mixed)
    assert sort_rows(mix_sources(docs, rates, seed=1).collect()) != sort_rows(mixed)


def test_preserves_all_columns_and_samples_null_ids_by_content(spark):
    docs = add_conflicting_columns(
        documents(spark, [(None, f"text {i}") for i in range(200)] + [(1, None)] * 2),
        "copy",
    )
    mixed = mix_sources(
        docs,
        spark.createDataFrame([(None, 1.5)], "source string, rate double"),
        copy_col="copy",
    )
    assert mixed.columns == docs.columns and conflicting_columns_preserved(mixed)
    (_, n_first_copies), (_, n_second_copies) = collect_tuples(
        mixed.groupBy("copy").count()
    )
    assert (
        n_first_copies == 202
        and 70 < n_second_copies < 130
        and mixed.where("doc_id = 1").count() in (2, 4)
    )
