"""Validate row numbering, running totals and lookback across partitions against single-partition windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings, collect_tuples
from tickerpress.operators import ordering


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame with a hot group key, a null group key and a single-row group."""
    group_key = F.expr(
        "CASE WHEN id = 7 THEN 'single' WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 'b' ELSE 'hot' END"
    )
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(5000).select(
            "id", group_key.alias("g"), (F.xxhash64("id") % 50).alias("v")
        )


def test_number_rows(rows):
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.orderBy(F.desc("v"), "id"))
    )
    assert_same_rows(ordering.number_rows(rows, [F.desc("v"), "id"], "n"), expected_df)


def test_skewed_group_is_spread_evenly_across_partitions(rows):
    partition_sizes = (
        ordering.number_rows(rows, ["g", "id"], "n")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1000


def test_add_row_numbers_per_group(rows):
    window = Window.partitionBy("g")
    expected_df = rows.withColumns(
        {
            "n": F.row_number().over(window.orderBy("v", "id")),
            "size": F.count("*").over(window),
        }
    )
    assert_same_rows(
        ordering.add_row_numbers(rows, ["g"], ["v", "id"], "n", "size"), expected_df
    )


def test_running_totals(rows):
    window = Window.partitionBy("g")
    expected_df = rows.withColumns(
        {
            "v_so_far": F.sum("v").over(window.orderBy("id")),
            "v_total": F.sum("v").over(window),
        }
    )
    assert_same_rows(ordering.running_totals(rows, ["g"], ["id"], ["v"]), expected_df)


@pytest.mark.parametrize("back", [1, 5, 300])
def test_lookback_spans_chunks_but_not_groups(rows, back):
    def add_lag_and_rolling_sum(df, window):
        frame = window.rowsBetween(-back, 0)
        return df.withColumns(
            {"lag": F.lag("v", back).over(window), "sum": F.sum("v").over(frame)}
        )

    numbered_df = ordering.number_rows(rows, ["g", "id"], "n")
    expected_df = add_lag_and_rolling_sum(
        numbered_df, Window.partitionBy("g").orderBy("id")
    )
    assert_same_rows(
        ordering.with_lookback(
            numbered_df, "n", back, add_lag_and_rolling_sum, by=["g"]
        ),
        expected_df,
    )


def test_empty_input_returns_empty_output(rows):
    assert ordering.number_rows(rows.limit(0), ["id"], "n").count() == 0
    assert ordering.running_totals(rows.limit(0), ["g"], ["id"], ["v"]).count() == 0


def test_sort_by_time_with_limit_returns_earliest_rows(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "t int")
    assert collect_tuples(ordering.sort_by_time(df, ["t"], limit=2)) == [(1,), (2,)]


@pytest.mark.parametrize("back", [1, 5, 300])
def test_series_window_spans_partitions_of_skewed_groups(spark, back):
    series_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 40)) AS g",
        "TIMESTAMP_NTZ '2024-03-10' + make_dt_interval(0, 0, 0, id * id / 50) AS at",
        "id",
    )

    def add_lag(df, window):
        return df.withColumns({"earlier": F.lag("id", back).over(window)})

    with settings(spark, LARGE_SCALE_CONF):
        expected_df = add_lag(series_df, Window.partitionBy("g").orderBy("at"))
        assert_same_rows(
            ordering.apply_series_window(series_df, "g", "at", back, add_lag),
            expected_df,
        )
