"""Test the fund study's report against metrics recomputed by brute force from its predictions."""

import math
from collections import Counter

import pytest

from tests.support import (
    JobResults,
    assert_same_rows,
    pairwise_auc,
    run_reference_query,
)
from tickerpress import plans


def test_metrics_match_predictions(spark, odd_dir, tmp_path):
    job_names = ["fund_direction_study", "fund_direction_predictions", "fund_roc_curve"]
    jobs = JobResults(spark, odd_dir, tmp_path, job_names)
    results = {row.symbol: row for row in jobs.rows("fund_direction_study")}
    daily_features = run_reference_query("fund_scaled_features", odd_dir)
    rows = jobs.frame("fund_direction_predictions").merge(daily_features, "outer")
    assert (
        rows.up_probability.isna() == rows.is_train
    ).all() and results.keys() == set(daily_features.symbol)
    for symbol, group in rows.groupby("symbol"):
        result = results[symbol]
        test_rows = group[~group.is_train]
        confusion, n = Counter(zip(test_rows.predicted, test_rows.direction)), len(
            test_rows
        )
        n_correct, variance = confusion[1, 1] + confusion[
            0, 0
        ], test_rows.direction.var(ddof=0)
        assert (result.n_train, result.n_test, result.n_test_up) == (
            len(group) - n,
            n,
            test_rows.direction.sum(),
        )
        assert (result.tp, result.fp, result.tn, result.fn) == (
            confusion[1, 1],
            confusion[1, 0],
            confusion[0, 0],
            confusion[0, 1],
        )
        assert (result.accuracy, result.rmse**2) == pytest.approx(
            (n_correct / n, 1 - n_correct / n)
        )
        assert result.r2 == pytest.approx(
            1 - (1 - n_correct / n) / variance if variance else None
        )
        assert result.auc == pytest.approx(
            pairwise_auc(test_rows.direction, test_rows.up_probability)
        )
        assert result.p_value == pytest.approx(
            sum(math.comb(n, k) for k in range(n_correct, n + 1)) / 2**n
        )
    assert set(
        jobs.detail("fund_direction_study", "skipped")["symbol"].to_pylist()
    ) == {"NEW", "UNDATED"}
    assert_same_rows(
        jobs.table("fund_roc_curve"), jobs.detail("fund_direction_study", "roc_curves")
    )


def test_holdout_accuracy_is_well_above_chance(spark, medium_dir):
    predictions = plans.fund_direction_predictions(spark, medium_dir).toPandas()
    assert (predictions.predicted == predictions.direction).mean() > 0.7
