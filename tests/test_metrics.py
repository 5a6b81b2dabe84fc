"""Validate evaluation metrics against brute-force and hand-calculated results."""

import random
import statistics

import numpy as np
import pytest

from tests.support import LARGE_SCALE_CONF, pairwise_auc, settings, collect_tuples
from tickerpress.operators import metrics

PREDICTION_SCHEMA = "g string, actual int, score double"


def test_roc_analysis_matches_brute_force(spark):
    rng = random.Random(5)
    groups = {
        f"random{n}": [(rng.randint(0, 1), rng.randint(0, 8) / 8) for _ in range(n)]
        for n in (9, 10, 11, 400)
    }
    groups |= {
        "tied": [(0, 0.0), (1, -0.0), (1, 0.0)],
        "one class": [(1, 0.2), (1, 0.9)],
    }
    rows = [
        (name, *sample)
        for name, samples in groups.items()
        for sample in [*samples, (None, 0.5), (1, None)]
    ]
    with settings(spark, LARGE_SCALE_CONF):
        counts_df = metrics.counts_by_threshold(
            spark.createDataFrame(rows, PREDICTION_SCHEMA), ["g"], "actual", "score"
        )
        auc_by_group = {
            row.g: row for row in metrics.roc_auc(counts_df, ["g"]).collect()
        }
        roc_points = collect_tuples(metrics.roc_curve(counts_df, ["g"]))
        confusion = {
            row.g: row
            for row in metrics.confusion_at_cutoff(counts_df, ["g"]).collect()
        }

    assert (
        auc_by_group["tied"].auc,
        auc_by_group["one class"].auc,
        auc_by_group["one class"].auc_auto,
    ) == (0.5, None, None)
    for name in groups.keys() - {"one class"}:
        positives, negatives = (
            [score for actual, score in groups[name] if actual == label]
            for label in (1, 0)
        )
        auc = pairwise_auc(*zip(*groups[name]))
        is_inverted = statistics.median(negatives) > statistics.median(positives)
        assert (auc_by_group[name].auc, auc_by_group[name].auc_auto) == pytest.approx(
            (auc, 1 - auc if is_inverted else auc)
        )
        thresholds = sorted({*positives, *negatives}, reverse=True)
        expected = [(None, 0, 0)] + [
            (t, sum(s >= t for s in positives), sum(s >= t for s in negatives))
            for t in thresholds
        ]
        assert [point[2:5] for point in roc_points if point[0] == name] == expected
        assert (confusion[name].tp, confusion[name].tn) == (
            sum(s > 0.5 for s in positives),
            sum(s <= 0.5 for s in negatives),
        )


def test_classification_metrics(spark):
    predictions = (
        [("a", 1, 1)] * 5
        + [("a", 0, 0)] * 3
        + [("a", 0, 1), ("a", 1, 0)]
        + [("never up", 1, 0)] * 2
    )
    counts_df = metrics.confusion_counts(
        spark.createDataFrame(predictions, "g string, y int, p int"), ["g"], "y", "p"
    )
    metric_cols = [
        "accuracy",
        "precision_up",
        "recall_up",
        "f1_up",
        "rmse",
        "r2",
        "p_value",
    ]
    mixed, never_up = (
        row[1:]
        for row in collect_tuples(
            metrics.classification_metrics(counts_df).select("g", *metric_cols)
        )
    )
    assert mixed == pytest.approx(
        (0.8, 5 / 6, 5 / 6, 5 / 6, 0.2**0.5, 1 - 2 / 2.4, 56 / 1024)
    )
    assert never_up == (0, 0, 0, 0, 1, None, 1)
    assert metrics.confusion_matrix(counts_df, ["g"]).count() == 8
    assert collect_tuples(metrics.pooled_confusion(counts_df)) == [
        (0, 0, 3),
        (0, 1, 3),
        (1, 0, 1),
        (1, 1, 5),
    ]


def test_regression_metrics_skip_nulls_and_handle_constant_targets(spark):
    y_true = np.array([1.0, 2.0, 4.0, 8.0])
    y_pred = np.array([2.0, 2.0, 3.0, 5.0])
    rows = [("a", float(y), float(p)) for y, p in zip(y_true, y_pred)] + [
        ("a", None, 1.0),
        ("a", 9.0, None),
    ]
    rows += [("flat", 0.1, float(p)) for p in range(3)]
    df = spark.createDataFrame(rows, "g string, y double, p double")
    varying_metrics, constant_metrics = collect_tuples(
        metrics.regression_metrics(df, ["g"], "y", "p")
    )
    expected = (
        4,
        2.75,
        2.75**0.5,
        1.25,
        1 - 2.75 / y_true.var(),
        np.corrcoef(y_true, y_pred)[0, 1] ** 2,
    )
    assert varying_metrics[1:] == pytest.approx(expected)
    assert constant_metrics[-2:] == (None, None)
