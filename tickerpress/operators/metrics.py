"""Per-group evaluation metrics. Class labels are 0 and 1; ``weight`` names an optional frequency weight column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column
from tickerpress.functions.numbers import binarize
from tickerpress.functions.statistics import (
    binomial_tail,
    squared_correlation,
    has_multiple_values,
)
from tickerpress.operators.ordering import running_totals

# Maps each confusion count to its (predicted, actual) matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}


def _weighted_count(condition: Column, weight: str | None) -> Column:
    return (
        F.count_if(condition)
        if weight is None
        else F.sum(F.when(condition, F.col(weight)).otherwise(0))
    )


def regression_metrics(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse``, ``mae``, ``r2`` and ``squared_correlation`` over non-null pairs.

    ``r2`` is 1 - SSE/SST, or null if ``actual`` is constant. The correlation is null if either column is constant.
    """
    error = F.col(actual) - F.col(predicted)
    mse = F.avg(error * error)
    return (
        df.where(error.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.when(
                has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
            ).alias("r2"),
            squared_correlation(actual, predicted).alias("squared_correlation"),
        )
    )


def confusion_counts(
    df: DataFrame,
    by: Sequence[str],
    actual: ColumnOrName,
    predicted: ColumnOrName,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with the counts ``tp``, ``fp``, ``tn`` and ``fn``."""
    actual, predicted = as_column(actual), as_column(predicted)
    return df.groupBy(*by).agg(
        *(
            _weighted_count((predicted == p) & (actual == a), weight).alias(name)
            for name, (p, a) in CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot :func:`confusion_counts` to four (``predicted``, ``actual``, ``n``) rows per group, including zeros."""
    cells = [
        F.struct(
            F.lit(p).alias("predicted"),
            F.lit(a).alias("actual"),
            F.col(name).alias("n"),
        )
        for name, (p, a) in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*by, F.inline(F.array(*cells)))


def pooled_confusion(counts_df: DataFrame) -> DataFrame:
    """Sum the confusion matrices of all groups into a ``pooled_n`` count per cell."""
    return (
        confusion_matrix(counts_df, [])
        .groupBy("predicted", "actual")
        .agg(F.sum("n").alias("pooled_n"))
    )


def classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add classification metrics to the output of :func:`confusion_counts`.

    Precision, recall and F1 are for class 1 and default to 0 on a zero denominator. ``rmse`` and ``r2`` compare the
    0/1 predictions with the labels. ``p_value`` is from an exact one-sided binomial test that accuracy exceeds 0.5.
    """
    tp, fp, tn, fn = (F.col(name) for name in CONFUSION_CELLS)
    n_cases, n_errors = F.col("n_cases"), fp + fn

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    return counts_df.withColumns(
        {"n_cases": tp + fp + tn + fn, "n_correct": tp + tn}
    ).withColumns(
        {
            "accuracy": F.try_divide("n_correct", n_cases),
            "precision_up": divide_or_zero(tp, tp + fp),
            "recall_up": divide_or_zero(tp, tp + fn),
            "f1_up": divide_or_zero(2 * tp, 2 * tp + n_errors),
            "rmse": F.sqrt(F.try_divide(n_errors, n_cases)),
            "r2": 1
            - F.try_divide(
                n_errors.cast("double") * n_cases, (tp + fn).cast("double") * (tn + fp)
            ),
            "p_value": binomial_tail("n_correct", "n_cases"),
        }
    )


def counts_by_threshold(
    df: DataFrame,
    by: Sequence[str],
    actual: str,
    score: str,
    weight: str | None = None,
    short_groups: bool = False,
) -> DataFrame:
    """Count cases per group and distinct score (``threshold``) for ROC analysis.

    ``up`` and ``down`` count the positive and negative cases with that score, and ``point`` is always 1. Each gets a
    running total, in descending score order, and a group total.

    Cases are aggregated before sorting, and the sort is distributed across tasks. Set ``short_groups`` if each group
    fits in one task, as daily series do, so that the aggregation and the sort share a single shuffle.
    """
    valid_df = df.dropna(subset=[actual, score])
    counts_df = (
        (valid_df.repartition(*by) if short_groups else valid_df)
        .groupBy(*by, (F.col(score) + 0.0).alias("threshold"))
        .agg(
            _weighted_count(F.col(actual) == 1, weight).alias("up"),
            _weighted_count(F.col(actual) == 0, weight).alias("down"),
            F.lit(1).alias("point"),
        )
    )
    cols = ["up", "down", "point"]
    if not short_groups:
        return running_totals(counts_df, by, [F.desc("threshold")], cols)
    window = Window.partitionBy(*by).orderBy(F.desc("threshold"))
    frames = {
        "so_far": window,
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return counts_df.withColumns(
        {
            f"{name}_{kind}": F.sum(name).over(frames[kind])
            for kind in frames
            for name in cols
        }
    )


def roc_curve(threshold_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ROC curve points from :func:`counts_by_threshold`, with the origin as ``point_no`` 0."""
    point_type = "struct<point_no: bigint, threshold: double, tp: bigint, fp: bigint>"
    point = F.struct("point_so_far", "threshold", "up_so_far", "down_so_far").cast(
        point_type
    )
    origin = F.struct(F.lit(0), F.lit(None), F.lit(0), F.lit(0)).cast(point_type)
    points = F.when(F.col("point_so_far") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        threshold_counts_df.select(*by, "up_total", "down_total", F.inline(points))
        .withColumns(
            {
                "tpr": F.try_divide("tp", "up_total"),
                "fpr": F.try_divide("fp", "down_total"),
            }
        )
        .drop("up_total", "down_total")
    )


def confusion_at_cutoff(
    threshold_counts_df: DataFrame, by: Sequence[str], cutoff: float = 0.5
) -> DataFrame:
    """Derive :func:`confusion_counts` from :func:`counts_by_threshold`, predicting 1 for scores above ``cutoff``."""
    predicted = binarize("threshold", cutoff)
    return threshold_counts_df.groupBy(*by).agg(
        *(
            _weighted_count(predicted == p, "up" if a else "down").alias(name)
            for name, (p, a) in CONFUSION_CELLS.items()
        )
    )


def _median_score(label: str) -> Column:
    """Build an aggregate over :func:`counts_by_threshold` for the exact median score of class ``up`` or ``down``."""
    twice_cumulative = F.col(f"{label}_so_far") * 2
    total = F.col(f"{label}_total")
    upper_median = F.max(F.when(twice_cumulative >= total, F.col("threshold")))
    lower_median = F.max(F.when(twice_cumulative > total, F.col("threshold")))
    return (upper_median + lower_median) / 2


def roc_auc(threshold_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_up``, ``n_down`` and the exact ROC AUC per group. The AUC is null if either class is empty.

    ``auc`` is the fraction of (up, down) pairs in which the up case scores higher, with ties counted as half.
    ``auc_auto`` switches to ``1 - auc`` if the down cases have the higher median score, which can overstate a poor
    model's performance.
    """
    concordant_pairs = F.sum(F.col("down") * (F.col("up_so_far") - F.col("up") / 2))
    auc = F.try_divide(concordant_pairs, F.sum("up").cast("double") * F.sum("down"))
    return threshold_counts_df.groupBy(*by).agg(
        F.sum("up").alias("n_up"),
        F.sum("down").alias("n_down"),
        auc.alias("auc"),
        F.when(_median_score("down") > _median_score("up"), 1 - auc)
        .otherwise(auc)
        .alias("auc_auto"),
    )
