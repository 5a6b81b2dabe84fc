"""Tests that jobs with a reference SQL statement match its results and use scalable query plans."""

from pathlib import Path

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    JobResults,
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    settings,
)
from tickerpress import plans
from tickerpress.plans.statements import load_statement

JOBS_WITH_SQL = sorted(
    path.stem
    for path in Path(plans.__file__).parent.rglob("*.sql")
    if path.stem in plans.__all__
)


@pytest.fixture
def executed_plans(spark):
    with recorded_plans(spark) as query_plans:
        yield query_plans


@pytest.fixture(scope="module")
def on_sample(spark, small_dir, tmp_path_factory):
    return JobResults(
        spark, small_dir, tmp_path_factory.mktemp("sample"), JOBS_WITH_SQL
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir, tmp_path_factory):
    with settings(spark, LARGE_SCALE_CONF), recorded_plans(spark) as query_plans:
        return (
            JobResults(spark, odd_dir, tmp_path_factory.mktemp("huge"), JOBS_WITH_SQL),
            query_plans,
        )


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(on_odd_rows, operator):
    query_plans = on_odd_rows[1]
    assert len(query_plans) > len(JOBS_WITH_SQL) and not [
        plan for plan in query_plans if operator in plan
    ]


def test_bar_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, executed_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans.sentiment_confusion(spark, small_dir)
    (scan,) = [line for line in executed_plans[0].splitlines() if "FileScan" in line]
    assert "In(symbol" in scan.split("PushedFilters")[1]
    assert "high_price" not in scan and "volume" not in scan


def test_panel_shuffles_grid_once_before_adding_prices_and_symbols(
    spark, small_dir, executed_plans
):
    plans.news_price_panel_4h(spark, small_dir)
    post_shuffle, pre_shuffle = executed_plans[-1].split("Exchange rangepartitioning")
    assert "Generate explode" in post_shuffle and "BroadcastHashJoin" in post_shuffle
    assert "Exchange hashpartitioning" not in post_shuffle + pre_shuffle


def test_block_news_never_shuffles_article_text(spark, small_dir):
    plan = get_physical_plan(plans.block_article_counts(spark, small_dir))
    assert not [
        line for line in plan.splitlines() if "Aggregate" in line and "text#" in line
    ]


def test_all_fund_features_share_one_shuffle_by_symbol(spark, small_dir):
    assert (
        get_physical_plan(plans.fund_scaled_features(spark, small_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "bars_chronological_export",
        "bar_rolling_features",
        "lagged_embeddings_minute",
        "sentiment_roc_curve",
    ],
)
def test_ordered_jobs_avoid_single_partition_exchange(
    spark, small_dir, executed_plans, name
):
    result_df = getattr(plans, name)(spark, small_dir)
    assert not [
        plan
        for plan in [*executed_plans, get_physical_plan(result_df)]
        if "Exchange SinglePartition" in plan
    ]


def test_top_k_is_applied_before_the_shuffle(spark, small_dir):
    plan = get_physical_plan(plans.headline_search(spark, small_dir))
    assert [
        line
        for line in plan.splitlines()
        if "WindowGroupLimit" in line and "Partial" in line
    ]


@pytest.mark.parametrize(
    "name", ["bar_rolling_features", "bar_news_asof", "sentiment_roc_curve"]
)
def test_result_is_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, odd_dir, name
):
    context = spark.sparkContext._jsc.sc()
    first_rdd_id = context.newRddId()
    with settings(spark, LARGE_SCALE_CONF):
        result_df = getattr(plans, name)(spark, odd_dir)
        expected = result_df.toArrow()
        context.env().mapOutputTracker().removeOutputsOnExecutor(
            context.env().executorId()
        )
        for rdd_id in range(first_rdd_id, context.newRddId()):
            context.env().blockManager().removeRdd(rdd_id)
        assert_same_rows(result_df, expected)


def test_bars_are_scanned_once_for_block_news_even_without_broadcasts(
    spark, odd_dir, executed_plans
):
    with settings(spark, LARGE_SCALE_CONF):
        plans.block_sentiment_returns(spark, odd_dir).toArrow()
    assert "".join(executed_plans).count("FileScan parquet [bar_id") == 1


def test_rolling_features_do_not_sample_or_materialize_bars(
    spark, small_dir, executed_plans
):
    plan = get_physical_plan(plans.bar_rolling_features(spark, small_dir))
    assert plan.count("Exchange") == 2 and not [
        executed_plan
        for executed_plan in executed_plans
        if "close_price" in executed_plan
    ]


def test_fund_roc_curve_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(plans.fund_roc_curve(spark, small_dir)).split(
        "FlatMapCoGroupsInArrow"
    )[0]
    assert plan.count("Exchange") == 1 and "rangepartitioning" not in plan
