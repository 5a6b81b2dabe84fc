"""Tests for boosted trees: split search, synthetic signals, early stopping, and single-task vs. distributed fitting."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    jobs_started,
    measure_peak_memory,
    settings,
    collect_tuples,
)
from tickerpress.models.boosting import (
    _fit_in_task,
    _model_row,
    _score_shard,
    fit_trees,
    fit_boosted,
    mean_importance,
)
from tickerpress.models.trees import BoostingSettings, LocalRows, add_trees, probability
from tickerpress.operators.skew import SALT
from tickerpress.operators.symbols import Symbols
from tickerpress.plans.companies.direction import DirectionStudy
from tickerpress.plans.funds.direction import predict_test_days
from tickerpress.session import MAX_FIT_CELLS, MAX_GROUP_ROWS


def brute_force_tree_predictions(
    x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's leaf value in the tree built by trying every threshold, with missing values on either side."""

    def score(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    leaf_values = np.full(len(x), -0.1 * gradient.sum() / (hessian.sum() + 1))
    candidates = [
        (column, threshold)
        for column in x.T
        for threshold in np.unique(column[~np.isnan(column)])
    ]
    splits = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for column, threshold in candidates
        for missing_left in (False, True)
    ]
    splits = [
        left_mask
        for left_mask in splits
        if min(hessian[left_mask].sum(), hessian[~left_mask].sum()) >= 1
    ]
    if depth and splits:
        best_split = max(
            splits, key=lambda left_mask: score(left_mask) + score(~left_mask)
        )
        if (
            score(best_split) + score(~best_split)
            > score(best_split | ~best_split) + 1e-6
        ):
            for child_mask in (best_split, ~best_split):
                leaf_values[child_mask] = brute_force_tree_predictions(
                    x[child_mask], gradient[child_mask], hessian[child_mask], depth - 1
                )
    return leaf_values


def test_trees_match_exhaustive_split_search(monkeypatch):
    monkeypatch.setattr("tickerpress.models.trees.BLOCK_ROWS", 150)
    rng = np.random.default_rng(0)
    x = rng.integers(0, 12, size=(400, 3)).astype(float)
    label = (x[:, 0] + x[:, 1] + rng.normal(size=400) * 3 > 11).astype(int)
    x[rng.random(x.shape) < 0.1] = np.nan
    trees, _ = fit_trees(
        LocalRows(x, label, np.ones(400, bool), 64), BoostingSettings(4, depth=2)
    )
    margin = np.zeros(400)
    for _ in range(4):
        up_probability = 1 / (1 + np.exp(-margin))
        margin += brute_force_tree_predictions(
            x, up_probability - label, up_probability * (1 - up_probability), depth=2
        )
    assert np.allclose(add_trees(np.zeros(400), trees, x), margin, atol=1e-5)


def test_binning_peak_memory_is_below_feature_matrix_size():
    x = np.random.default_rng(1).normal(size=(200_000, 6))
    label = (x[:, 0] > 0).astype(int)
    is_fit = np.arange(len(x)) % 5 > 0
    assert measure_peak_memory(lambda: LocalRows(x, label, is_fit, 64)) < x.nbytes


def make_training_batches(
    x: np.ndarray, label: np.ndarray, is_fit: np.ndarray
) -> list[pa.RecordBatch]:
    features = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1]), x.ravel())
    return pa.table(
        {"features": features, "label": label, "is_fit": is_fit}
    ).to_batches(10_000)


def test_embedding_fit_peak_memory_stays_near_float64_feature_matrix_size():
    x = np.random.default_rng(2).standard_normal((500_000, 6), np.float32).astype(float)
    batches = make_training_batches(
        x, (x[:, 0] > 0).astype(np.int32), np.arange(len(x)) % 5 > 0
    )
    assert (
        measure_peak_memory(
            lambda: _fit_in_task("a", iter(batches), BoostingSettings(2, 4))
        )
        < 1.5 * x.nbytes
    )


def test_shard_scoring_peak_memory_is_below_feature_matrix_size():
    x = np.random.default_rng(4).normal(size=(195_000, 6))
    label = (x.sum(axis=1) > 0).astype(int)
    x[::7, 1] = np.nan
    trees, errors = fit_trees(
        LocalRows(x[:1000], label[:1000], np.ones(1000, bool), 64),
        BoostingSettings(3, depth=4),
    )
    shard = (
        pa.Table.from_batches(make_training_batches(x, label, label > 0))
        .rename_columns({"is_fit": SALT})
        .slice(123)
    )
    model = _model_row("a", trees, errors)
    results = []

    assert (
        measure_peak_memory(lambda: results.append(_score_shard(shard, model)))
        < x.nbytes
    )
    assert np.array_equal(
        results[0]["up_probability"],
        probability(add_trees(np.zeros(len(x)), trees, x))[123:],
    )
    assert results[0]["label"] == shard["label"]


@pytest.mark.parametrize("factor", [1, 1 + 1e-12, 1e300, 1e-300])
def test_single_task_fit_preserves_feature_precision(factor):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((15_000, 3), np.float32).astype(float)
    label = (x.sum(axis=1) > rng.normal(size=len(x))).astype(int)
    is_fit = np.arange(len(x)) % 5 > 0
    x[10_000:] *= factor
    x[::7, 1] = np.nan
    params = BoostingSettings(rounds=2, depth=9)
    trees, _ = fit_trees(LocalRows(x, label, is_fit, params.bins), params)
    (nodes,) = _fit_in_task("a", iter(make_training_batches(x, label, is_fit)), params)[
        "nodes"
    ].to_pylist()
    assert [tuple(node.values()) for node in nodes] == np.concatenate(trees).tolist()


@pytest.mark.parametrize(
    ("wrong", "best", "last"),
    [([5, 4, 4, 6, 4, 1], 2, 5), ([5, 6, 6, 4, 3, 3, 9], 5, 7)],
)
def test_early_stopping_uses_validation_error(wrong, best, last):
    class StubRows:
        edges = np.zeros((1, 2))

        def histogram(self, trees, current_tree, level):
            return np.zeros((2, 1, 1, 3))

        def mistakes(self, trees):
            return np.array([[0, 10], [wrong[len(trees) - 1], 10]])

    trees, errors = fit_trees(
        StubRows(), BoostingSettings(rounds=7, depth=1, patience=3)
    )
    assert (len(trees), errors[:, 1].tolist()) == (
        best,
        [count / 10 for count in wrong[:last]],
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic data labelled by the sign of ``a`` in group "sign" and by whether ``b`` is null in group "gaps"."""
    rng = np.random.default_rng(8)
    rows = [("tiny", key, 1.0, 1.0, None, 1.0) for key in range(29)]
    for key, (a, b, noise) in enumerate(rng.normal(size=(300, 3)).tolist()):
        rows.append(("sign", key, a, b, None, a))
        rows.append(("gaps", key, a, None if noise > 0 else b, float("inf"), noise))
        rows.append(("noisy", key, a, b, None, a + b + noise))
    return spark.createDataFrame(
        rows, "symbol string, key int, a double, b double, c double, actual double"
    )


@pytest.fixture(scope="module")
def study(planted):
    return DirectionStudy(planted, ["key"], list("abc"))


def test_models_learn_synthetic_signals(spark, study):
    results = {row.symbol: row for row in study.results().collect()}
    assert (
        results["sign"].auc > 0.9
        and results["gaps"].auc > 0.9
        and results["noisy"].auc > 0.7
    )
    assert collect_tuples(
        study.skipped(Symbols.of(spark, ["sign", "tiny", "unpriced"]))
    ) == [("tiny", 29), ("unpriced", 0)]
    top_features_df = (
        study.models.importance()
        .where("place = 1 AND gain > 0.9")
        .select("symbol", "feature")
    )
    assert collect_tuples(top_features_df) == [("gaps", "b"), ("sign", "a")]


def test_test_set_does_not_leak_into_training(planted, study):
    splits_df = study.predictions().select("symbol", "key", "row_use")
    perturbations = {
        name: F.expr(f"if(row_use = 'test', -100 * {name}, {name})")
        for name in ("b", "actual")
    }
    perturbed_df = planted.join(splits_df, ["symbol", "key"]).withColumns(perturbations)
    assert_same_rows(
        DirectionStudy(perturbed_df, ["key"], list("abc")).models.table,
        study.models.table,
        tolerance=0,
    )


def test_early_stopping_can_validate_on_test_set(planted):
    direction_study = DirectionStudy(
        planted.where("symbol = 'noisy'"), ["key"], list("abc"), validate_on="test"
    )
    best_round = direction_study.models.stopping_curve().where("is_best").first()
    assert direction_study.results().first().accuracy == round(
        1 - best_round.validation_error, 3
    )


@pytest.fixture(scope="module")
def labelled(planted):
    return planted.withColumns(
        {
            "b": F.expr("if(key % 7 = 0, NULL, round(b))"),
            "up": F.expr("int(actual > 0)"),
            "row_use": F.expr("if(key % 4 = 0, 'validation', 'fit')"),
        }
    ).checkpoint()


@pytest.mark.parametrize(
    "rule",
    [
        BoostingSettings(100, depth=4, patience=10),
        BoostingSettings(7, 2, 0.5, patience=6),
        BoostingSettings(2, 3),
    ],
)
def test_distributed_fit_matches_single_task_fit(spark, labelled, rule):
    single_task_models = fit_boosted(labelled, list("abc"), "up", rule)
    expected = single_task_models.predict(labelled).toArrow()
    with settings(spark, {**LARGE_SCALE_CONF, MAX_FIT_CELLS: 100, MAX_GROUP_ROWS: 250}):
        distributed_models = fit_boosted(
            labelled.repartition(3), list("abc"), "up", rule
        )
        assert_same_rows(
            distributed_models.table, single_task_models.table, tolerance=0
        )
        assert_same_rows(distributed_models.predict(labelled), expected, tolerance=0)


def test_distributed_fit_job_count_does_not_grow_with_group_count(spark, labelled):
    job_counts = []
    for num_groups in (1, 6):
        symbol_col = F.explode(F.lit([f"copy {i}" for i in range(num_groups)]))
        df = labelled.where("symbol = 'noisy'").withColumn("symbol", symbol_col)
        with settings(spark, {MAX_FIT_CELLS: 100}), jobs_started(spark) as count_jobs:
            fit_boosted(
                df, list("abc"), "up", BoostingSettings(rounds=3, depth=2, patience=10)
            )
            job_counts.append(count_jobs())
    assert job_counts[1] <= job_counts[0]


def test_fund_models_train_only_on_their_own_history(planted):
    daily_df = planted.where("symbol != 'gaps'").select(
        "symbol",
        F.date_from_unix_date("key").alias("trade_date"),
        F.expr("key < if(symbol = 'tiny', 3, 210)").alias("is_train"),
        F.expr("int(if(symbol = 'noisy', key >= 210, actual > 0))").alias("direction"),
        "a",
        "b",
    )
    predictions = predict_test_days(daily_df).toPandas()
    accuracy = (
        (predictions.predicted == predictions.direction)
        .groupby(predictions.symbol)
        .mean()
    )
    assert accuracy["sign"] > 0.9
    assert (accuracy["tiny"], accuracy["noisy"]) == (1, 0)
    single_fund_predictions = predict_test_days(
        daily_df.where("symbol = 'sign'")
    ).toPandas()
    assert sorted(single_fund_predictions.up_probability) == sorted(
        predictions.query("symbol == 'sign'").up_probability
    )


def test_mean_importance_excludes_models_that_never_use_the_feature(spark):
    gains_df = spark.createDataFrame(
        [("A", "x", 1.0), ("B", "x", 0.2), ("B", "y", 0.8)],
        ["symbol", "feature", "gain"],
    )
    assert collect_tuples(mean_importance(gains_df)) == [
        ("x", 2, 0.6, 2),
        ("y", 1, 0.8, 1),
    ]
