"""Ordinary least squares per group. Tasks pre-aggregate their rows, so only moments are shuffled to the solver."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerpress.arrays import vectors_to_matrix
from tickerpress.functions.statistics import squared_correlation, has_multiple_values
from tickerpress.models.algebra import solve_least_squares
from tickerpress.models.moments import Moments, accumulate_moments
from tickerpress.operators.joins import join_lookup
from tickerpress.operators.reshape import assemble_features
from tickerpress.session import max_fit_cells

_FIT_SCHEMA = (
    "n_rows bigint, intercept double, coefficients array<double>, r_squared double"
)


def _single_row_batch(values: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([[value] for value in values], schema=schema)


def _task_moments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, max_cells: int
) -> Iterator[pa.RecordBatch]:
    by = schema.names[:-1]

    def iter_matrices() -> Iterator[tuple[tuple, np.ndarray]]:
        for batch in batches:
            values = vectors_to_matrix(batch["features"], missing=np.nan)
            indexed_keys = pa.table(batch.select(by)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = indexed_keys.group_by(by, use_threads=False).aggregate(
                [("_row", "list")]
            )
            for key, row_idx in zip(groups.select(by).to_pylist(), groups["_row_list"]):
                yield tuple(key.values()), values[row_idx.values.to_numpy()]

    return (
        _single_row_batch([*key, moments.to_bytes()], schema)
        for key, moments in accumulate_moments(iter_matrices(), max_cells)
    )


def _solve(moments: Moments) -> tuple:
    gram, cross_cov, scale = moments.standardized()
    standardized_coefs = solve_least_squares(gram, cross_cov, max_rank=moments.n - 1)
    explained_variance = np.nansum(standardized_coefs * cross_cov)
    coefficients = standardized_coefs * scale
    return (
        moments.n,
        moments.mean[-1] - np.nansum(coefficients * moments.mean[:-1]),
        [None if np.isnan(value) else value for value in coefficients],
        (
            min(1.0, explained_variance * moments.n / moments.scatter()[-1, -1])
            if explained_variance > 0
            else None
        ),
    )


def ols_fit(
    df: DataFrame, by: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit OLS per group, returning ``n_rows``, ``intercept``, ``coef_<feature>`` columns and in-sample ``r_squared``.

    Rows with missing values are dropped. A feature that is a linear combination of the intercept and earlier features
    gets a null coefficient. ``r_squared`` is null if the target or the fitted value is constant.
    """
    columns = [*features, target]
    key_schema = df.select(*by).schema
    moments_schema, model_schema = (
        StructType([*key_schema, *StructType.fromDDL(ddl)])
        for ddl in ("moments binary", _FIT_SCHEMA)
    )
    compute_moments = partial(
        _task_moments,
        schema=to_arrow_schema(moments_schema),
        max_cells=max_fit_cells(df.sparkSession),
    )

    def fit_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_moments = (
            Moments.from_bytes(payload.as_py())
            for batch in batches
            for payload in batch["moments"]
        )
        yield _single_row_batch(
            [*key, *_solve(reduce(Moments.merge, partial_moments))],
            to_arrow_schema(model_schema),
        )

    training_df = assemble_features(
        df.dropna(subset=columns).select(*by, *columns), columns
    )
    models = (
        training_df.mapInArrow(compute_moments, moments_schema)
        .groupBy(*by)
        .applyInArrow(fit_group, model_schema)
    )
    coefficients = (
        F.get("coefficients", index).alias(f"coef_{name}")
        for index, name in enumerate(features)
    )
    return models.select(*by, "n_rows", "intercept", *coefficients, "r_squared")


def predict_linear(
    df: DataFrame, models: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Score each row with its group's :func:`ols_fit` model, adding ``predicted`` and the model's ``r_squared``.

    A null feature gives a null prediction; null coefficients count as 0. Rows of groups without a model are dropped.
    """
    terms = (F.coalesce(f"coef_{name}", F.lit(0.0)) * F.col(name) for name in features)
    predicted = sum(terms, F.col("intercept"))
    return join_lookup(df, models, by).select(
        *df.columns, predicted.alias("predicted"), "r_squared"
    )


def simple_regression(
    df: DataFrame, by: Sequence[str], feature: str, target: str
) -> DataFrame:
    """Fit closed-form univariate OLS per group, returning ``n_rows``, ``intercept``, ``slope`` and ``r_squared``."""
    slope = F.when(
        has_multiple_values(feature),
        F.try_divide(F.covar_pop(feature, target), F.var_pop(feature)),
    )
    return (
        df.dropna(subset=[feature, target])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            (F.avg(target) - F.coalesce(slope, F.lit(0.0)) * F.avg(feature)).alias(
                "intercept"
            ),
            slope.alias("slope"),
            squared_correlation(feature, target).alias("r_squared"),
        )
    )
