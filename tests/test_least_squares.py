"""Validate per-group least squares regression against NumPy."""

import numpy as np
import pytest

from tests.support import collect_tuples
from tickerpress.models.least_squares import ols_fit, predict_linear, simple_regression

SCHEMA = "g string, a double, b double, c double, y double"


def frame(spark, groups: dict[str, np.ndarray], extra_rows=()):
    rows = [(name, *row) for name, matrix in groups.items() for row in matrix.tolist()]
    return spark.createDataFrame([*rows, *extra_rows], SCHEMA)


def test_ols_matches_numpy_and_drops_collinear_and_constant_features(spark):
    full_rank = np.random.default_rng(1).normal(size=(50, 4)) + [0, 1e6, 0, 0]
    collinear = full_rank.copy()
    constant_x = full_rank.copy()
    constant_y = full_rank.copy()
    collinear[:, 1], constant_x[:, 0], constant_y[:, 3] = (
        3 * full_rank[:, 0] - 1,
        0.1,
        0.1,
    )
    groups = {
        "full": full_rank,
        "aliased": collinear,
        "constant": constant_x,
        "two": full_rank[:2],
        "one": full_rank[:1],
        "flat": constant_y,
    }
    expected_features = {
        "full": [0, 1, 2],
        "aliased": [0, 2],
        "constant": [1, 2],
        "two": [0],
        "one": [],
        "flat": [0, 1, 2],
    }
    incomplete_rows = [
        ("full", None, 1.0, 1.0, 1.0),
        ("full", 1.0, 1.0, 1.0, None),
        ("none", None, 1.0, 1.0, 1.0),
    ]
    fits = {
        row.g: row
        for row in ols_fit(
            frame(spark, groups, incomplete_rows), ["g"], list("abc"), "y"
        ).collect()
    }

    assert fits.keys() == groups.keys()
    for name, matrix in groups.items():
        x = matrix[:, expected_features[name]]
        y = matrix[:, 3]
        fit = fits[name]
        beta = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean())[0]
        coefficients = [fit.coef_a, fit.coef_b, fit.coef_c]
        assert [
            index for index, value in enumerate(coefficients) if value is not None
        ] == expected_features[name]
        assert [
            coefficients[index] for index in expected_features[name]
        ] == pytest.approx(beta.tolist())
        assert (fit.n_rows, fit.intercept) == (
            len(y),
            pytest.approx(y.mean() - x.mean(axis=0) @ beta),
        )
        expected_r2 = (
            None
            if name in ("one", "flat")
            else pytest.approx(np.corrcoef(y, x @ beta)[0, 1] ** 2)
        )
        assert fit.r_squared == expected_r2


def test_null_feature_yields_null_prediction_even_without_a_coefficient(spark):
    linear_data = np.array([[1.0, 5, 5, 3], [2, 5, 5, 5], [3, 5, 5, 7]])
    df = frame(
        spark,
        {"g": linear_data},
        [("g", 4.0, None, 5.0, 9.0), ("no model", None, 1.0, 1.0, 1.0)],
    )
    predictions_df = predict_linear(
        df, ols_fit(df, ["g"], list("abc"), "y"), ["g"], list("abc")
    )
    assert [
        row[0] for row in collect_tuples(predictions_df.select("predicted"))
    ] == pytest.approx([None, 3, 5, 7])


def test_simple_regression_on_constant_feature_returns_target_mean(spark):
    df = frame(
        spark, {"flat": np.array([[0.1, 0, 0, 1], [0.1, 0, 0, 2], [0.1, 0, 0, 6]])}
    )
    assert collect_tuples(simple_regression(df, ["g"], "a", "y")) == [
        ("flat", 3, 3, None, None)
    ]
