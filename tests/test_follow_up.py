"""Tests for the study that fits the regression and direction models on selected features."""

from collections import Counter

import pandas as pd
import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import JobResults, run_reference_query, write_inputs
from tickerpress import plans
from tickerpress.concurrency import run_concurrently
from tickerpress.functions.vectors import feature_names
from tickerpress.plans.companies.follow_up import most_common_top_features

JOB_NAME = "selected_feature_study"
FEATURE_NAMES = feature_names(96, (0, 1))


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory) -> JobResults:
    return JobResults(
        spark,
        small_dir,
        tmp_path_factory.mktemp("selected"),
        [JOB_NAME, "lasso_study_4h"],
    )


def test_ties_are_broken_by_feature_order_not_name(spark):
    top_features = [
        "emb_9_lag1",
        "emb_9_lag1",
        "emb_10",
        "emb_1_lag1",
        "emb_2",
        None,
        None,
        None,
    ]
    summary = spark.createDataFrame(
        [(name,) for name in top_features], "top_feature string"
    )
    assert most_common_top_features(summary, FEATURE_NAMES) == [
        "emb_9_lag1",
        "emb_2",
        "emb_10",
        "emb_1_lag1",
    ]
    assert most_common_top_features(summary, FEATURE_NAMES, 2) == [
        "emb_9_lag1",
        "emb_2",
    ]


def test_defaults_to_top_lasso_features_and_records_selection_method(results):
    counts = Counter(results.frame("lasso_study_4h").top_feature.dropna())
    expected = [
        *sorted(counts, key=lambda name: (-counts[name], FEATURE_NAMES.index(name)))[
            :5
        ],
        "block_no",
    ]
    assert {tuple(row.features) for row in results.rows(JOB_NAME)} == {tuple(expected)}
    assert results.detail(JOB_NAME, "features")["feature"].to_pylist() == expected
    assert (
        results.detail(JOB_NAME, "lasso").num_rows
        == results.table("lasso_study_4h").num_rows
    )
    for detail in ("features", "regression", "direction"):
        assert set(results.detail(JOB_NAME, detail)["features_chosen"].to_pylist()) == {
            "on all rows"
        }


def test_both_models_match_standalone_jobs(spark, results, small_dir, tmp_path):
    features = results.rows(JOB_NAME)[0].features
    regression, direction = run_concurrently(
        spark,
        lambda: {
            row[0]: row
            for row in plans.return_regression_study(
                spark, small_dir, tmp_path, features
            ).collect()
        },
        lambda: {
            row[0]: row
            for row in plans.direction_study_4h(
                spark, small_dir, tmp_path, features
            ).collect()
        },
    )
    metrics = ("n_test", "best_round", "accuracy", "auc")
    skipped = results.detail(JOB_NAME, "skipped")["symbol"].to_pylist()
    for row in results.rows(JOB_NAME):
        assert (
            row.n_complete,
            row.intercept,
            *row.coefficients,
            row.r_squared,
        ) == pytest.approx(regression[row.symbol][1:])
        assert (row.symbol in skipped) == (row.n_rows < 30)
        assert [row[name] for name in metrics] == [
            None if row.n_rows < 30 else direction[row[0]][name] for name in metrics
        ]


def test_company_counts_are_preserved_without_embeddings(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", generate_edge_case_tables() | {"article_encodings": []}
    )
    returns = (
        run_reference_query("panel_high_returns", data_dir)
        .dropna(subset="bar_high_return")
        .groupby("symbol")
        .bar_high_return
    )
    expected_counts = {
        symbol: (len(group), (group > 0).sum()) for symbol, group in returns
    }

    custom_rows = plans.selected_feature_study(
        spark, data_dir, tmp_path, ["block_no", "emb_2", "emb_2"], 2
    ).collect()
    assert {
        row.symbol: (row.n_rows, row.n_up) for row in custom_rows
    } == expected_counts
    assert all(
        row.features == ["emb_2", "block_no"] and row[4:8] == (0, None, None, None)
        for row in custom_rows
    )
    assert set(pd.read_parquet(tmp_path / f"{JOB_NAME}_features").features_chosen) == {
        "by the caller"
    }

    default_rows = plans.selected_feature_study(
        spark, data_dir, tmp_path, width=2
    ).collect()
    assert len(default_rows) == len(expected_counts)
    assert all(
        row.features == ["block_no"] and row.n_complete == row.n_rows
        for row in default_rows
    )


@pytest.mark.parametrize("name", ["emb_97", "emb_0", "emb_3_lag", "volume"])
def test_unknown_feature_is_rejected_before_reading_input(spark, tmp_path, name):
    with pytest.raises(ValueError, match=f"'{name}' is not an embedding feature"):
        plans.selected_feature_study(spark, str(tmp_path), features=["emb_1", name])
