"""Cross-validated LASSO for multiple groups with shared features, in a single pass over the rows.

Spark aggregates the rows into moments per group and fold. Each training set is built by merging fold moments, so
every fit and its held-out error are computed in a separate small task without reading the raw rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerpress.arrays import vectors_to_matrix
from tickerpress.functions.numbers import finite
from tickerpress.functions.vectors import names_array_literal
from tickerpress.models.algebra import solve_lasso_path
from tickerpress.models.moments import Moments, compute_fold_moments, iter_chunks
from tickerpress.operators.metrics import regression_metrics
from tickerpress.operators.splits import FOLDS, HASH_BUCKETS, SEED, AlignedFolds, lot
from tickerpress.scratch import materialize, materialize_with_metrics
from tickerpress.session import compute_partitions, max_fit_cells, max_group_rows

STEPS = 100

# Sentinel fold with no rows; holding it out fits the model on the full dataset.
_NO_FOLD = 0
_PATH_SCHEMA = (
    "group string, held_out int, step int, lambda_max double, lambda_value double, "
    "n_rows bigint, sse double, l1_norm double, intercept double, coefficients array<double>"
)


def _build_penalty_grid(
    moments: Moments, n_folds: int, steps: int
) -> tuple[float, np.ndarray]:
    """Return the smallest penalty that zeroes all coefficients, and the penalty grid (empty if tuning is skipped)."""
    _, cross_cov, _ = moments.standardized()
    lambda_max = float(np.abs(cross_cov).max())
    if lambda_max <= 1e-12 * (moments.high[-1] - moments.low[-1]):
        return 0.0, np.empty(0)
    if moments.n < n_folds:
        return lambda_max, np.empty(0)
    return lambda_max, lambda_max * np.geomspace(
        1, 1e-2 if moments.n < len(cross_cov) else 1e-4, steps
    )


def _fit_path(pdf: pd.DataFrame, n_folds: int, steps: int) -> pd.DataFrame:
    """Fit one regularisation path and evaluate it on the held-out fold, or on all rows if there is none."""
    held_out = pdf["held_out"].iloc[0]
    fold_moments = {
        fold: Moments.from_bytes(payload)
        for fold, payload in sorted(zip(pdf["fold"], pdf["moments"]))
    }
    lambda_max, penalties = _build_penalty_grid(
        reduce(Moments.merge, fold_moments.values()), n_folds, steps
    )
    if held_out != _NO_FOLD and not len(penalties):
        return pd.DataFrame()
    train_moments = reduce(
        Moments.merge,
        (moments for fold, moments in fold_moments.items() if fold != held_out),
    )
    gram, cross_cov, scale = train_moments.standardized()
    path = (
        solve_lasso_path(gram, cross_cov, penalties)
        if len(penalties)
        else np.zeros((1, len(cross_cov)))
    )
    coefficients = path * scale
    intercepts = train_moments.mean[-1] - coefficients @ train_moments.mean[:-1]
    eval_moments = fold_moments.get(held_out, train_moments)
    return pd.DataFrame(
        {
            "group": pdf["group"].iloc[0],
            "held_out": held_out,
            "step": np.arange(1, len(path) + 1),
            "lambda_max": lambda_max,
            "lambda_value": penalties if len(penalties) else None,
            "n_rows": eval_moments.n,
            "sse": eval_moments.squared_errors(intercepts, coefficients),
            "l1_norm": np.abs(path).sum(axis=1),
            "intercept": intercepts,
            "coefficients": list(coefficients) if held_out == _NO_FOLD else None,
        }
    )


def _cross_validate(paths: DataFrame) -> DataFrame:
    """Return one row per group and step, with the full-data fit and the cross-validation error of its penalty."""
    is_held_out = F.col("held_out") != _NO_FOLD
    full_fit = F.struct(
        "lambda_max",
        "lambda_value",
        "n_rows",
        "sse",
        "l1_norm",
        "intercept",
        "coefficients",
    )
    steps = paths.groupBy("group", "step").agg(
        F.first(F.when(~is_held_out, full_fit), ignorenulls=True).alias("fit"),
        F.sort_array(
            F.collect_list(F.when(is_held_out, F.struct("held_out", "n_rows", "sse")))
        ).alias("folds"),
    )

    def average_per_row(term) -> Column:
        # Sum the folds in a fixed order so that steps with identical models tie exactly.
        return F.aggregate(
            "folds", F.lit(0.0), lambda acc, fold: acc + term(fold)
        ) / F.col("n_rows")

    variance = average_per_row(
        lambda fold: fold["n_rows"]
        * F.pow(fold["sse"] / fold["n_rows"] - F.col("cv_mse"), 2)
    )
    return (
        steps.select("group", "step", "folds", "fit.*")
        .withColumn("cv_mse", average_per_row(lambda fold: fold["sse"]))
        .withColumn("cv_se", F.sqrt(F.try_divide(variance, F.size("folds") - 1)))
        .withColumn(
            "is_chosen",
            F.row_number().over(Window.partitionBy("group").orderBy("cv_mse", "step"))
            == 1,
        )
        .drop("folds")
    )


def _nonzero_terms() -> Column:
    terms = F.transform(
        "coefficients",
        lambda value, index: F.struct(index.alias("index"), value.alias("value")),
    )
    return F.filter(terms, lambda term: term["value"] != 0)


@dataclass(frozen=True)
class LassoFit:
    """Fitted regularisation paths and summary tables for all groups. Returned by :func:`lasso_cv`."""

    by: str
    names: Sequence[str]
    rows: DataFrame
    steps: DataFrame
    n_groups: int

    def _name(self, index: Column) -> Column:
        return F.get(names_array_literal(self.names), index)

    def _chosen(self) -> DataFrame:
        lambda_min = F.col("lambda_value").alias("lambda_min")
        return self.steps.where("is_chosen").select(
            "group",
            "lambda_max",
            lambda_min,
            "intercept",
            _nonzero_terms().alias("terms"),
        )

    def curve(self) -> DataFrame:
        """Return the penalty, optimal objective, non-zero coefficient count and CV error per group and step."""
        objective = F.col("sse") / (2 * F.col("n_rows")) + F.col(
            "lambda_value"
        ) * F.col("l1_norm")
        return self.steps.where(F.col("lambda_value").isNotNull()).select(
            F.col("group").alias(self.by),
            "step",
            "lambda_value",
            objective.alias("objective"),
            F.size(_nonzero_terms()).alias("n_nonzero"),
            "cv_mse",
            "cv_se",
            "is_chosen",
        )

    def coefficients(self) -> DataFrame:
        """Return the non-zero coefficients of each group's selected model, on the original feature scale."""
        return (
            self._chosen()
            .select("*", F.inline("terms"))
            .select(
                F.col("group").alias(self.by),
                self._name(F.col("index")).alias("feature"),
                (F.col("index") + 1).alias("feature_no"),
                F.col("value").alias("coefficient"),
                "intercept",
                "lambda_min",
            )
        )

    def _predictions_of(self, models: DataFrame) -> DataFrame:
        """Compute predictions for ``models``, which must be small enough to broadcast."""
        by = self.by
        width = len(self.names)
        models_bc = self.rows.sparkSession.sparkContext.broadcast(models.toArrow())

        def predict_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            groups, intercepts, coefficients = models_bc.value.columns
            features = vectors_to_matrix(chunk["features"], missing=0.0)
            all_predictions = (
                features @ vectors_to_matrix(coefficients, missing=0.0).T
                + intercepts.to_numpy()
            )
            assignments = chunk["uses"].flatten()
            row_idx = pc.list_parent_indices(chunk["uses"])
            model_idx = pc.index_in(assignments.field("group"), groups)
            predicted = all_predictions[
                row_idx.to_numpy(), model_idx.fill_null(0).to_numpy()
            ]
            keys = chunk.drop_columns(["features", "uses"]).take(row_idx)
            columns = [
                assignments.field("group"),
                *keys.columns,
                assignments.field("target"),
                predicted,
            ]
            return pa.record_batch(
                columns, [by, *keys.column_names, "target", "predicted"]
            ).filter(model_idx.is_valid())

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                predict_chunk,
                iter_chunks(batches if len(models_bc.value) else (), width),
            )

        schema = StructType(
            [StructField(by, StringType()), *self.rows.drop("features", "uses").schema]
        )
        return self.rows.mapInArrow(
            predict_partition, schema.add("target", "double").add("predicted", "double")
        )

    def predictions(self) -> DataFrame:
        """Return each row's key, its ``target`` and the value ``predicted`` by its group's selected model.

        Models are broadcast in buckets of bounded size, with one pass over the rows per bucket. Each task converts
        one chunk of rows at a time and releases it before reading the next.
        """
        models = self.steps.where("is_chosen").select(
            "group", "intercept", "coefficients"
        )
        n_buckets = (
            self.n_groups * len(self.names) // max_fit_cells(self.rows.sparkSession) + 1
        )
        bucket_dfs = (
            self._predictions_of(models.where(F.pmod(F.hash("group"), n_buckets) == i))
            for i in range(n_buckets)
        )
        return reduce(DataFrame.union, bucket_dfs)

    def selection(self) -> DataFrame:
        """Return each group's selected penalty and features, and its top feature by |coefficient| (first on ties)."""
        magnitudes = F.transform("terms", lambda term: F.abs(term["value"]))
        top_term = F.try_element_at(
            "terms", F.array_position(magnitudes, F.array_max(magnitudes)).cast("int")
        )
        return self._chosen().select(
            F.col("group").alias(self.by),
            "lambda_max",
            "lambda_min",
            self._name(top_term["index"]).alias("top_feature"),
            top_term["value"].alias("top_coefficient"),
            F.array_join(
                F.transform("terms", lambda term: self._name(term["index"])), ", "
            ).alias("selected"),
        )

    def summary(self) -> DataFrame:
        """Return :meth:`selection` with each group's row count and in-sample metrics, which need one extra pass."""
        selection = self.selection()
        metrics = regression_metrics(
            self.predictions(), [self.by], "target", "predicted"
        )
        r2 = F.when(
            F.col("r2").isNotNull() & F.col("top_feature").isNull(), 0.0
        ).otherwise(F.col("r2"))
        return selection.join(metrics, self.by).select(
            self.by,
            "n_rows",
            *selection.columns[1:],
            "mse",
            "rmse",
            "mae",
            r2.alias("r2")
        )


def _attach_uses(
    vectors: DataFrame,
    folds_df: DataFrame,
    key_cols: Sequence[str],
    partition_id: Column,
    n_partitions: int,
) -> DataFrame:
    """Join each vector to its list of (group, fold, target) assignments and partition the result in one shuffle."""
    assignments = folds_df.select(
        *key_cols, F.struct("group", "fold", "target").alias("use")
    )
    return (
        assignments.unionByName(
            vectors.select(*key_cols, "features"), allowMissingColumns=True
        )
        .withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
        .groupBy("_task", *key_cols)
        .agg(
            F.first("features", ignorenulls=True).alias("features"),
            F.collect_list("use").alias("uses"),
        )
        .where(F.col("features").isNotNull() & (F.size("uses") > 0))
        .drop("_task")
    )


def lasso_cv(
    vectors: DataFrame,
    targets: DataFrame,
    key_cols: Sequence[str],
    feature_names: Sequence[str],
    target: str,
    by: str = "symbol",
    n_folds: int = FOLDS,
    steps: int = STEPS,
    seed: int = SEED,
) -> LassoFit:
    """Fit one LASSO per group of ``targets``, selecting its penalty by cross-validation.

    ``vectors`` is unique on ``key_cols``, with ``features`` named by ``feature_names``; missing values count as 0. The
    objective is SSE / 2n + lambda * sum(|coefficient|), on features scaled by their population standard deviation,
    with an unpenalised intercept. The grid is log-spaced from the smallest penalty that zeroes all coefficients down
    to 0.01 times that if there are fewer rows than features, else 0.0001 times. The penalty with the lowest CV error is
    selected (the largest on ties). Groups with fewer rows than folds, or with no signal, get an intercept-only model.
    """
    spark = vectors.sparkSession
    valid_targets = targets.select(
        F.col(by).alias("group"), *key_cols, finite(target).alias("target")
    ).dropna(subset="target")
    aligned_folds = AlignedFolds(valid_targets, "group", key_cols, n_folds, seed)
    n_partitions = n_folds * (
        aligned_folds.largest_group // (n_folds * max_group_rows(spark)) + 1
    )
    rows = materialize(
        _attach_uses(
            vectors,
            aligned_folds.rows,
            key_cols,
            (lot(key_cols, seed) * n_partitions / HASH_BUCKETS).cast("int"),
            n_partitions,
        )
    )
    fit_inputs = (
        compute_fold_moments(rows, len(feature_names), n_partitions)
        .withColumn("held_out", F.explode(F.sequence(F.lit(_NO_FOLD), F.lit(n_folds))))
        .repartition(compute_partitions(spark), "group", "held_out")
    )
    paths = fit_inputs.groupBy("group", "held_out").applyInPandas(
        lambda pdf: _fit_path(pdf, n_folds, steps), _PATH_SCHEMA
    )
    cv_results, metrics = materialize_with_metrics(
        _cross_validate(paths), groups=F.count_if("is_chosen")
    )
    return LassoFit(by, feature_names, rows, cv_results, metrics["groups"])
