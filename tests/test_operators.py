"""Validate the article, bar, reshaping, ranking and splitting operators against hand-calculated results."""

import math
from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_input_df,
    settings,
    collect_tuples,
)
from tickerpress.operators import ranking, reshape, splits
from tickerpress.operators.articles import dedup_articles
from tickerpress.operators.bars import block_bars, current_bars
from tickerpress.operators.grid import block_grid
from tickerpress.operators.scaling import robust_scale
from tickerpress.plans.markets.downloads import resample_wide_bars


def test_duplicate_articles_are_merged_field_by_field(spark):
    rows = [
        (1, None, "noon", None, "text", None, "B", 0.1),
        (2, date(2024, 1, 2), None, None, None, "text", "A", None),
        (3, date(2024, 1, 1), "09:00:00", "title", "text", "other", "B", 0.3),
        (4, None, None, None, "Text", None, None, math.nan),
        (5, date(2024, 1, 1), "00:00:00", "no text", None, None, "A", 1.0),
    ]
    assert collect_tuples(
        dedup_articles(make_input_df(spark, "scraped_articles", rows))
    ) == [
        (1, 1, datetime(2024, 1, 2, 9), "title", "text", 0.2, "A; B", 3),
        (2, 4, None, None, "Text", None, "", 1),
    ]


def test_articles_with_same_timestamp_are_ordered_by_full_text(spark):
    texts = [prefix * 300 + suffix for suffix in "😀zｚaZ" for prefix in "cab"]
    rows = [
        (n, date(2024, 1, 1), "09:00:00", None, text, None, None, None)
        for n, text in enumerate(texts)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        numbered_rows = collect_tuples(
            dedup_articles(
                make_input_df(spark, "scraped_articles", rows), ["first_scrape_id"]
            )
        )
    assert [texts[first_scrape_id] for _, first_scrape_id in numbered_rows] == sorted(
        texts
    )


def test_block_grid_covers_only_dates_with_articles_and_numbers_rows(spark):
    timestamps = [
        datetime(2024, 1, 1, 5),
        datetime(2024, 1, 1, 6),
        datetime(2024, 1, 3, 23),
        None,
    ]
    articles_df = spark.createDataFrame(
        list(enumerate(timestamps, 1)), "article_no bigint, published_at timestamp_ntz"
    )
    grid = block_grid(articles_df).orderBy("block_start", "article_no").collect()
    assert [row.article_no for row in grid] == [0, 1, 2, *[0] * 9, 3]
    assert [row.block_no for row in grid] == [1, 2, *range(2, 13)]
    assert [row.row_no for row in grid] == list(range(1, 14))
    assert {row.block_start.day for row in grid} == {1, 3}
    assert block_grid(articles_df, hours=12).count() == 5


def test_correction_replaces_entire_bar_and_aggregation_skips_nulls(spark):
    bars = [
        (1, "A", datetime(2024, 1, 1, 4), 99.0, 99.0, 1.0, 99.0, 5),
        (4, "A", datetime(2024, 1, 1, 4), None, 10.0, 9.0, 9.0, None),
        (2, "A", datetime(2024, 1, 1, 5), 10.0, 13.0, math.nan, 12.0, None),
        (3, "A", datetime(2024, 1, 1, 6), 11.0, 11.0, 11.0, None, None),
    ]
    aggregated_df = block_bars(
        current_bars(make_input_df(spark, "company_bars", bars * 2))
    )
    assert collect_tuples(aggregated_df) == [
        ("A", datetime(2024, 1, 1, 4), 10, 13, 9, 12, 0, 3, 0.2)
    ]


def test_resample_infers_symbols_from_column_names_and_skips_incomplete_symbols(spark):
    columns = [f"a_b.c_{suffix.title()}" for suffix in reshape.SUFFIXES] + [
        "short_open",
        "short_close",
        "note",
    ]
    wide_df = spark.createDataFrame([(1, 4, 1, 2, 7, 1.0, 1.0, "x")], columns)
    resampled_df = resample_wide_bars(
        wide_df.withColumn("bar_time", F.expr("TIMESTAMP_NTZ '2024-01-01 05:00:00'"))
    )
    assert collect_tuples(
        resampled_df.select("symbol", "interval_label", "volume", "bar_return")
    ) == [("a_b.c", "04:00–08:00", 7, 1)]


def test_conform_selects_renames_casts_and_reorders(spark):
    df = spark.createDataFrame([("1", "x", "dropped")], ["a.b", "c d", "e"])
    conformed_df = reshape.conform(
        df,
        ["a.b", "c d"],
        {"a.b": "n", "c d": "bad"},
        ["bad"],
        {"n": "int", "bad": "int"},
    )
    assert [row.asDict() for row in conformed_df.collect()] == [{"bad": None, "n": 1}]
    assert conformed_df.columns == ["bad", "n"]


def test_union_melt_and_fill_missing(spark):
    first_df = spark.createDataFrame([(1.0, math.nan)], ["a", "b"])
    second_df = spark.createDataFrame([(2.0,)], ["b"])
    union_df = reshape.union_tables({"one": first_df, "two": second_df}, "tag")
    assert collect_tuples(reshape.fill_missing(union_df, ["a", "b"])) == [
        ("one", 1, 0),
        ("two", 0, 2),
    ]
    assert collect_tuples(reshape.melt_metrics(union_df, "tag", ["a"])) == [
        ("one", "a", 1),
        ("two", "a", None),
    ]


def test_vector_to_columns_round_trip(spark):
    df = spark.createDataFrame([(1, [1.0, None, 3.0])], "id int, v array<double>")
    wide_df = reshape.vector_to_columns(df, "v", "emb_")
    assert reshape.select_features(wide_df, prefix="emb_", exclude=["emb_2"]) == [
        "emb_1",
        "emb_3",
    ]
    assert_same_rows(
        reshape.assemble_features(
            wide_df, reshape.select_features(wide_df, "emb_"), "v"
        ),
        df,
    )
    assert collect_tuples(reshape.fill_missing(df, ["v"])) == [(1, [1, 0, 3])]


def test_top_k_breaks_ties_and_rank_preserves_them(spark):
    df = spark.createDataFrame(
        [("g", n, value) for n, value in enumerate([9, 8, 7, 6, 5, 5, None])],
        ["g", "n", "v"],
    )
    assert [
        row[1]
        for row in collect_tuples(
            ranking.top_k_per_group(df, ["g"], [F.desc("v"), "n"], 5)
        )
    ] == [0, 1, 2, 3, 4]
    assert [row[-1] for row in collect_tuples(ranking.with_rank(df, "v"))] == [
        1,
        2,
        3,
        4,
        5,
        5,
        None,
    ]
    feature_counts_df = ranking.count_top_features(
        df.withColumnRenamed("v", "top_feature"), places=2
    )
    assert collect_tuples(feature_counts_df) == [
        (5, 2, 1),
        (6, 1, 2),
        (7, 1, 2),
        (8, 1, 2),
        (9, 1, 2),
    ]


def make_grouped_df(spark, **sizes: int):
    return spark.createDataFrame(
        [(group, n) for group, size in sizes.items() for n in range(size)], ["g", "n"]
    )


def test_random_split_has_exact_sizes_and_is_deterministic_per_seed(spark):
    df = make_grouped_df(spark, a=1, b=10, c=333)
    split_df = splits.random_split(df, ["g"], ["n"])
    assert collect_tuples(split_df.where("is_train").groupBy("g").count()) == [
        ("a", 1),
        ("b", 7),
        ("c", 234),
    ]
    assert (
        abs(
            split_df.where("g = 'c'")
            .select(F.corr("n", F.col("is_train").cast("int")))
            .first()[0]
        )
        < 0.15
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(splits.random_split(df.repartition(5), ["g"], ["n"]), split_df)
    assert collect_tuples(
        splits.random_split(df, ["g"], ["n"], seed=1)
    ) != collect_tuples(split_df)


def test_validation_set_is_drawn_from_training_set(spark):
    df = make_grouped_df(spark, a=30)
    splits_df = splits.three_way_split(df, ["g"], ["n"]).join(
        splits.random_split(df, ["g"], ["n"]), ["g", "n"]
    )
    expected = [("fit", True, 16), ("test", False, 9), ("validation", True, 5)]
    assert collect_tuples(splits_df.groupBy("row_use", "is_train").count()) == expected


def test_fold_sizes_are_balanced(spark):
    fold_sizes = Counter(
        (row.g, row.fold)
        for row in splits.assign_folds(
            make_grouped_df(spark, a=3, b=52), ["g"], ["n"]
        ).collect()
    )
    assert [fold_sizes["a", fold] for fold in range(1, 6)] == [1, 1, 1, 0, 0]
    assert [fold_sizes["b", fold] for fold in range(1, 6)] == [11, 11, 10, 10, 10]


def test_time_split_assigns_earliest_rows_to_training_set(spark):
    train_df = splits.time_split(make_grouped_df(spark, a=10, b=90), ["g"], "n").where(
        "is_train"
    )
    assert collect_tuples(train_df.groupBy("g").agg(F.count("*"), F.max("n")), "g") == [
        ("a", 7, 6),
        ("b", 62, 61),
    ]


def test_small_groups_can_be_dropped_or_listed(spark):
    df = make_grouped_df(spark, a=4, b=5)
    assert {row.g for row in splits.filter_by_group_size(df, "g", 5).collect()} == {"b"}
    assert collect_tuples(
        splits.group_sizes(df, "g", make_grouped_df(spark, b=2, c=2))
    ) == [("a", 4), ("b", 5), ("c", 0)]


def test_scaling_uses_training_rows_only(spark):
    rows = [
        ("g", x != 100, float(x), 7.0 if x != 100 else 9.0) for x in (1, 2, 4, 10, 100)
    ]
    scaled_df = robust_scale(
        spark.createDataFrame(rows, ["g", "is_train", "x", "flat"]),
        ["g"],
        ["x", "flat"],
    )
    assert collect_tuples(scaled_df.select("x", "flat")) == [
        ((x - 3) / 3.75, 2 * (x == 100)) for x in (1, 2, 4, 10, 100)
    ]
