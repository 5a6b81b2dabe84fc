"""Train/validation/test splits and cross-validation folds.

Random splits order rows by a seeded hash of the row key. This is deterministic regardless of input partitioning
and, unlike independent per-row sampling, produces splits of exact size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.operators.joins import Lookup, join_lookup
from tickerpress.operators.ordering import add_row_numbers

SEED = 123
TRAIN_SHARE = 0.7
FOLDS = 5
HASH_BUCKETS = 1 << 16

FIT = "fit"
VALIDATION = "validation"
TEST = "test"


def _add_random_rank(
    df: DataFrame, by: Sequence[str], key: Sequence[str], seed: int, size: str
) -> DataFrame:
    """Add a random rank within each group as ``_draw``. ``key`` must be unique within a group."""
    return add_row_numbers(
        df, by, [F.xxhash64(F.lit(seed), *by, *key), *key], "_draw", size
    )


def random_split(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Flag ``stratum_train_rows = ceil(train_share * stratum_rows)`` random rows per stratum as ``is_train``."""
    return (
        _add_random_rank(df, strata, key, seed, "stratum_rows")
        .withColumn("stratum_train_rows", F.ceil(F.col("stratum_rows") * train_share))
        .withColumn("is_train", F.col("_draw") <= F.col("stratum_train_rows"))
        .drop("_draw")
    )


def three_way_split(
    df: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    train_share: float = TRAIN_SHARE,
    validation_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add the split label ``row_use`` (fit, validation or test) and the group size ``n_rows``.

    The training rows match :func:`random_split`; ``validation_share`` of them are held out for validation.
    """
    n_train = F.ceil(F.col("n_rows") * train_share)
    n_fit = n_train - F.ceil(n_train * validation_share)
    split_label = (
        F.when(F.col("_draw") <= n_fit, FIT)
        .when(F.col("_draw") <= n_train, VALIDATION)
        .otherwise(TEST)
    )
    return (
        _add_random_rank(df, by, key, seed, "n_rows")
        .withColumn("row_use", split_label)
        .drop("_draw")
    )


def assign_folds(
    df: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    n_folds: int = FOLDS,
    seed: int = SEED,
    size: str = "n_rows",
) -> DataFrame:
    """Assign each group's rows to near-equal folds, numbered from 1. ``size`` names the added group size column."""
    fold = ((F.col("_draw") - 1) % n_folds + 1).cast("int")
    return (
        _add_random_rank(df, by, key, seed, size).withColumn("fold", fold).drop("_draw")
    )


def lot(key: Sequence[str], seed: int = SEED) -> Column:
    """Hash a key into one of :data:`HASH_BUCKETS` buckets. A key maps to the same bucket in every group."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), HASH_BUCKETS)


class AlignedFolds:
    """Assigns near-equal folds per group by hash bucket range, so a key gets roughly the same fold in all groups.

    Fold boundaries come from row counts per bucket (see :func:`lot`), which avoids sorting the input rows. Fold sizes
    are exact to within one bucket.
    """

    def __init__(
        self,
        df: DataFrame,
        by: str,
        key: Sequence[str],
        n_folds: int = FOLDS,
        seed: int = SEED,
    ):
        window = Window.partitionBy(by)
        count = F.col("count")
        preceding_rows = F.sum(count).over(window.orderBy("lot")) - count
        group_size = F.sum(count).over(window)
        bucket_counts = df.groupBy(by, lot(key, seed).alias("lot")).count()
        bucket_positions = bucket_counts.withColumns(
            {"share": preceding_rows * n_folds / group_size, "size": group_size}
        )
        fold_starts = F.array(
            *(
                F.min(F.when(F.col("share") >= fold, F.col("lot")))
                for fold in range(n_folds)
            )
        )
        boundaries = bucket_positions.groupBy(by).agg(
            fold_starts.alias("_starts"), F.max("size").alias("_size")
        )
        lookup = Lookup(boundaries, [by], largest=F.max("_size"))
        fold = F.size(F.filter("_starts", lambda start: start <= lot(key, seed)))
        self.rows = lookup.join_to(df).select(*df.columns, fold.alias("fold"))
        self.largest_group = lookup.measured["largest"] or 0


def time_split(
    df: DataFrame, by: Sequence[str], date_col: str, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Flag the first ``floor(n_rows * train_share)`` rows of each daily series as ``is_train``, and add ``n_rows``."""
    window = Window.partitionBy(*by).orderBy(date_col)
    n_rows = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            "n_rows": n_rows,
            "is_train": F.row_number().over(window) <= F.floor(n_rows * train_share),
        }
    )


def group_sizes(df: DataFrame, by: str, listed: DataFrame | None = None) -> DataFrame:
    """Count the rows in each group as ``n_rows``. Groups that occur only in ``listed`` get 0."""
    row_counts = df.select(by, F.lit(1).alias("n_rows"))
    if listed is not None:
        row_counts = row_counts.unionByName(listed.select(by, F.lit(0).alias("n_rows")))
    return row_counts.groupBy(by).agg(F.sum("n_rows").alias("n_rows"))


def filter_by_group_size(
    df: DataFrame, by: str, min_rows: int, counted: str | None = None
) -> DataFrame:
    """Keep groups with at least ``min_rows`` rows. ``counted`` optionally names a precomputed group size column."""
    if counted:
        return df.where(F.col(counted) >= min_rows)
    eligible_groups = group_sizes(df, by).where(F.col("n_rows") >= min_rows).select(by)
    return join_lookup(df, eligible_groups, [by], "left_semi").select(*df.columns)
