"""Validate LASSO against its optimality conditions, brute-force cross-validation and MLlib."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    measure_peak_memory,
    settings,
)
from tickerpress.models import moments
from tickerpress.models.algebra import solve_lasso_path
from tickerpress.models.lasso import LassoFit, lasso_cv
from tickerpress.models.moments import Moments
from tickerpress.operators.splits import AlignedFolds
from tickerpress.session import MAX_FIT_CELLS

FEATURE_NAMES = [f"x{number}" for number in range(1, 9)]
DATASET_KINDS = ["normal", "binary", "sparse", "copies", "near copies"]


@search_settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(2, 40),
    st.integers(1, 30),
    st.sampled_from(DATASET_KINDS),
    st.integers(0),
)
def test_every_step_of_the_path_is_optimal(rows, width, kind, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows, width))
    mostly_empty_rows = x * (rng.random((rows, 1)) < 0.2)
    repeated_columns = x[:, rng.integers(width, size=width)]
    nearly_repeated = repeated_columns + x * 10.0 ** -rng.integers(2, 8)
    x = dict(
        zip(
            DATASET_KINDS,
            [x, x > 0, mostly_empty_rows, repeated_columns, nearly_repeated],
        )
    )[kind]
    gram, cross, _ = Moments.of(
        np.column_stack([x, rng.integers(-2, 3, rows)]).astype(float)
    ).standardized()
    penalties = max(np.abs(cross).max(), 1e-3) * np.geomspace(1, 1e-4, 100)
    for penalty, beta in zip(penalties, solve_lasso_path(gram, cross, penalties)):
        gradient = (cross - gram @ beta) / penalty
        assert np.abs(gradient).max() < 1 + 1e-4
        assert np.allclose(gradient[beta != 0], np.sign(beta[beta != 0]), atol=1e-4)


@pytest.mark.parametrize("width", [3, 30, 70, 300])
def test_merged_moments_are_numerically_stable_with_large_mean(width):
    matrix = np.random.default_rng(0).normal(size=(40, width)) + 1e8
    serialized = Moments.of(matrix[:10]).to_bytes()
    merged = Moments.from_bytes(serialized).merge(Moments.of(matrix[10:]))
    assert np.allclose(
        merged.scatter() / merged.n, np.cov(matrix.T, bias=True), atol=1e-7
    )
    assert len(serialized) <= matrix[:14].nbytes


def fit_coordinate_descent(
    x: np.ndarray, y: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a reference LASSO by coordinate descent on row-level data rather than aggregated moments."""
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / std
    beta = np.zeros(x.shape[1])
    for j in list(range(len(beta))) * 60:
        unpenalized_coef = beta[j] + z[:, j] @ (y - y.mean() - z @ beta) / len(y)
        beta[j] = np.sign(unpenalized_coef) * max(abs(unpenalized_coef) - penalty, 0)
    return y.mean() - x.mean(axis=0) @ (beta / std), beta / std


@pytest.fixture(scope="module")
def problem(spark):
    """Build a dataset where group "signal" depends on x2 and x5, x8 is constant, and some values are null or non-finite."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 8)) * [1, 10, 1, 1, 0.1, 1, 1, 0] + 0.1
    raw_features = x.tolist()
    raw_features[0][0], raw_features[1][1], raw_features[2][2] = None, np.nan, np.inf
    x[[0, 1, 2], [0, 1, 2]] = 0
    y = 3 + 0.2 * x[:, 1] - 10 * x[:, 4] + rng.normal(size=200) / 2
    groups = {
        "signal": y,
        "few": y[:4],
        "single": y[:1],
        "flat": np.full(20, 0.1),
        "wide": y[:6],
    }
    targets = [
        (name, key, float(value))
        for name, values in groups.items()
        for key, value in enumerate(values)
    ]
    targets += [("unpriced", 0, None)]
    return (
        x,
        y,
        spark.createDataFrame(
            list(enumerate(raw_features)), "key int, features array<double>"
        ),
        spark.createDataFrame(targets, "symbol string, key int, y double"),
    )


@pytest.fixture(scope="module")
def fit(problem):
    return lasso_cv(*problem[2:], ["key"], FEATURE_NAMES, "y")


def test_cv_curve_matches_brute_force_cross_validation(problem, fit):
    x, y, _, targets_df = problem
    folds_df = AlignedFolds(
        targets_df.where("symbol = 'signal'"), "symbol", ["key"]
    ).rows.orderBy("key")
    fold = np.array([row.fold for row in folds_df.collect()])
    curve = fit.curve().where("symbol = 'signal'").orderBy("step").toPandas()
    assert curve.step.tolist() == list(range(1, 101))
    assert curve.lambda_value[99] == pytest.approx(curve.lambda_value[0] * 1e-4)
    assert (curve.objective[0], curve.n_nonzero[0], curve.n_nonzero[1]) == (
        pytest.approx(y.var() / 2),
        0,
        1,
    )
    assert curve.index[curve.is_chosen].tolist() == [curve.cv_mse.idxmin()]
    for step in curve.iloc[::11].itertuples():
        fold_mses = []
        for held_out in range(1, 6):
            intercept, beta = fit_coordinate_descent(
                x[fold != held_out], y[fold != held_out], step.lambda_value
            )
            fold_mses.append(np.mean((y - intercept - x @ beta)[fold == held_out] ** 2))
        intercept, beta = fit_coordinate_descent(x, y, step.lambda_value)
        objective = np.mean(
            (y - intercept - x @ beta) ** 2
        ) / 2 + step.lambda_value * np.abs(beta) @ x.std(axis=0)
        assert (step.cv_mse, step.cv_se) == pytest.approx(
            (np.mean(fold_mses), np.std(fold_mses, ddof=1) / np.sqrt(5))
        )
        assert step.objective == pytest.approx(objective)


def test_recovers_known_signal_and_matches_mllib(spark, problem, fit):
    x, y, *_ = problem
    summary = fit.summary().where("symbol = 'signal'").first()
    selected = (
        fit.coefficients().where("symbol = 'signal'").orderBy("feature_no").toPandas()
    )
    assert (summary.top_feature, summary.top_coefficient) == (
        "x5",
        pytest.approx(-10, abs=1),
    )
    assert (
        summary.selected == ", ".join(selected.feature)
        and "x2" in summary.selected
        and "x8" not in summary.selected
    )

    residuals = (
        y - selected.intercept[0] - x[:, selected.feature_no - 1] @ selected.coefficient
    )
    expected = (
        np.mean(residuals**2),
        np.abs(residuals).mean(),
        1 - residuals.var() / y.var(),
    )
    assert (summary.mse, summary.mae, summary.r2) == pytest.approx(expected)

    train_df = spark.createDataFrame(
        list(zip(x.tolist(), y.tolist())), ["features", "label"]
    )
    estimator = LinearRegression(
        elasticNetParam=1, regParam=summary.lambda_min, tol=1e-10
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector("features")).coalesce(1)
    )
    assert model.coefficients.toArray()[selected.feature_no - 1] == pytest.approx(
        selected.coefficient, abs=5e-3
    )


def test_summary_includes_small_and_constant_target_groups(problem, fit):
    summary = {row.symbol: row for row in fit.summary().collect()}
    assert summary.keys() == {"signal", "few", "single", "flat", "wide"}
    for name in ("few", "single", "flat"):
        assert (
            summary[name].lambda_min,
            summary[name].top_feature,
            summary[name].selected,
        ) == (None, None, "")
    assert summary["few"].lambda_max > 0 and summary["flat"].lambda_max == 0
    assert (summary["few"].mse, summary["few"].r2, summary["flat"].r2) == (
        pytest.approx(problem[1][:4].var()),
        0,
        None,
    )
    curve = fit.curve().toPandas()
    assert set(curve.symbol) == {"signal", "wide"}
    assert curve.query("symbol == 'wide'").lambda_value.min() == pytest.approx(
        summary["wide"].lambda_max / 100
    )


def test_fit_is_independent_of_chunking_partitioning_and_merge_depth(
    spark, problem, fit, monkeypatch
):
    monkeypatch.setattr(moments, "_FAN_IN", 2)
    with settings(
        spark,
        {
            **LARGE_SCALE_CONF,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
            MAX_FIT_CELLS: 50,
        },
    ):
        refit = lasso_cv(
            problem[2].repartition(7),
            problem[3].repartition(3),
            ["key"],
            FEATURE_NAMES,
            "y",
        )
        assert_same_rows(refit.summary(), fit.summary())


def test_folds_are_balanced_per_group_and_aligned_across_large_groups(spark):
    sizes = {"three": 3, "seven": 7, "hundred": 103, "large": 20_000, "larger": 30_000}
    df = spark.createDataFrame(sizes.items(), "g string, n int").select(
        "g", F.explode(F.sequence(F.lit(1), "n"))
    )
    fold_assignments = AlignedFolds(df, "g", ["col"]).rows.toPandas()
    for group, group_rows in fold_assignments.groupby("g"):
        counts = group_rows.fold.value_counts()
        assert (
            len(counts) == min(5, sizes[group])
            and np.ptp(counts) <= 1 + sizes[group] // 5000
        )
    shared_key_folds = fold_assignments.pivot(
        index="col", columns="g", values="fold"
    ).dropna(subset="large")
    assert (shared_key_folds.large == shared_key_folds.larger).mean() > 0.98


def test_accumulate_moments_merges_chunks_by_group_and_fold():
    chunks = [
        ((group, 1), np.random.default_rng(seed).normal(size=(30, 4)))
        for seed in range(9)
        for group in "ab"
    ]
    assert sorted(
        (key, merged.n) for key, merged in moments.accumulate_moments(chunks, 32)
    ) == [
        (("a", 1), 270),
        (("b", 1), 270),
    ]
    assert sum(merged.n for _, merged in moments.accumulate_moments(chunks, 20)) == 540


@pytest.mark.parametrize(
    ("batches", "copies"), [(10, 1), (1, 10)], ids=["more batches", "longer batch"]
)
def test_fold_moments_peak_memory_is_bounded_with_10x_rows(spark, batches, copies):
    matrix = np.random.default_rng(6).normal(size=(12_000, 193))
    assignments = [
        [{"group": "a", "fold": 1, "target": target}] for target in matrix[:, -1]
    ]
    batch = pa.record_batch(
        {
            "features": list(matrix[:, :-1]),
            "uses": assignments,
            "origin": [0] * len(matrix),
        }
    )
    df = spark.createDataFrame(pa.table(batch.slice(0, 1)))
    with mock.patch.object(type(df), "mapInArrow") as mock_map_in_arrow:
        moments.compute_fold_moments(df, 192, 1)
    map_fn = mock_map_in_arrow.call_args.args[0]
    large_input = [pa.concat_batches([batch] * copies)] * batches
    outputs = []

    assert measure_peak_memory(
        lambda: outputs.extend(map_fn(large_input))
    ) < 1.2 * measure_peak_memory(lambda: list(map_fn([batch])))
    (merged,) = (Moments.from_bytes(output["moments"][0].as_py()) for output in outputs)
    assert merged.n == 120_000
    assert np.allclose(merged.mean, matrix.mean(axis=0), rtol=0, atol=1e-12)
    assert np.allclose(
        merged.scatter() / merged.n, np.cov(matrix.T, bias=True), rtol=0, atol=1e-12
    )


def test_fold_moments_peak_memory_is_bounded_with_10x_groups_per_row(spark):
    matrix = np.random.default_rng(8).normal(size=(12_000, 193))

    def make_batch(stride: int) -> pa.RecordBatch:
        assignments = [
            [
                {"group": str(group), "fold": 1, "target": target}
                for group in range(row_index % stride, 10, stride)
            ]
            for row_index, target in enumerate(matrix[:, -1])
        ]
        return pa.record_batch(
            {
                "features": list(matrix[:, :-1]),
                "uses": assignments,
                "origin": [0] * len(matrix),
            }
        )

    sparse, dense = make_batch(10), make_batch(1)
    df = spark.createDataFrame(pa.table(dense.slice(0, 1)))
    with mock.patch.object(type(df), "mapInArrow") as mock_map_in_arrow:
        moments.compute_fold_moments(df, 192, 1)
    map_fn = mock_map_in_arrow.call_args.args[0]
    outputs = []

    assert measure_peak_memory(
        lambda: outputs.extend(map_fn([dense]))
    ) < 1.2 * measure_peak_memory(lambda: list(map_fn([sparse])))
    assert len(outputs) == 10
    for merged in (
        Moments.from_bytes(output["moments"][0].as_py()) for output in outputs
    ):
        assert merged.n == len(matrix)
        assert np.array_equal(
            [merged.low, merged.high], [matrix.min(axis=0), matrix.max(axis=0)]
        )
        assert np.allclose(merged.mean, matrix.mean(axis=0), rtol=0, atol=1e-12)
        assert np.allclose(
            merged.scatter() / merged.n, np.cov(matrix.T, bias=True), rtol=0, atol=1e-12
        )


def test_prediction_peak_memory_is_bounded_with_10x_rows(spark):
    x = np.random.default_rng(7).normal(size=(12_000, 192))
    weights = np.linspace(-1, 1, 192)
    assignments = [
        [{"group": "a", "fold": 1, "target": target}] for target in x @ weights + 2
    ]
    batch = pa.record_batch(
        {"key": range(len(x)), "features": list(x), "uses": assignments}
    )
    df = spark.createDataFrame(pa.table(batch.slice(0, 1)))
    steps = pa.table(
        {
            "group": ["a"],
            "is_chosen": [True],
            "intercept": [2.0],
            "coefficients": [weights],
        }
    )
    with mock.patch.object(type(df), "mapInArrow") as mock_map_in_arrow:
        LassoFit(
            "symbol", [f"x{n}" for n in range(192)], df, spark.createDataFrame(steps), 1
        ).predictions()
    map_fn = mock_map_in_arrow.call_args.args[0]
    large_batch = pa.concat_batches([batch] * 10)
    outputs = []

    assert measure_peak_memory(
        lambda: outputs.extend(map_fn([large_batch]))
    ) < 1.2 * measure_peak_memory(lambda: list(map_fn([batch])))
    predictions = pa.Table.from_batches(outputs)
    assert predictions["key"].to_pylist() == large_batch["key"].to_pylist()
    assert np.allclose(
        predictions["predicted"], predictions["target"], rtol=0, atol=1e-12
    )


def test_recovers_signal_from_1536_features_with_rows_partitioned_by_fold(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 1536)).astype(np.float32)
    y = 2 * x[:, 1200] - x[:, 7] + rng.normal(size=400) / 10
    features_df = spark.createDataFrame(
        pa.table({"key": range(400), "features": list(x)})
    )
    targets_df = spark.createDataFrame(
        pa.table({"symbol": ["A"] * 400, "key": range(400), "y": y})
    )
    wide_fit = lasso_cv(
        features_df,
        targets_df,
        ["key"],
        [f"x{number}" for number in range(1536)],
        "y",
        steps=20,
    )
    assert {
        row.feature
        for row in wide_fit.coefficients().where("abs(coefficient) > 0.5").collect()
    } == {"x1200", "x7"}
    partition_matches = Counter(
        wide_fit.rows.select(F.spark_partition_id() + 1 == F.col("uses.fold")[0])
        .toPandas()
        .iloc[:, 0]
    )
    assert partition_matches[True] > 0.85 * 400
