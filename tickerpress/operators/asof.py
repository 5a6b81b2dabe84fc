"""Backward as-of joins: match each left row to the latest right row at or before it, within a tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.operators.joins import join_lookup
from tickerpress.operators.skew import SALT, salt_hot_keys


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    *,
    by: Sequence[str] = (),
    tolerance: str = "24 hours",
    prefer: Sequence[str] = (),
    tick: str = "1 microsecond",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest right row between ``left_time - tolerance`` and ``left_time``, inclusive.

    Unmatched left rows are dropped. All right columns come from the matched row, including nulls. Timestamp ties are
    broken by the highest values in the ``prefer`` columns.

    Both sides are bucketed into intervals of length ``tolerance``, then unioned and sorted within each bucket, which
    avoids generating candidate pairs. The right side is first reduced to its latest row per ``tick``, plus one row
    carried forward from each bucket to the next. A coarse tick therefore bounds the right rows per bucket; results are
    exact as long as at least one side's timestamps are aligned to ticks. Buckets with many left rows are salted. If
    ``left`` is expensive to recompute, pass a cheaper DataFrame with similar keys and timestamps as ``sized_like`` to
    use for skew detection.
    """
    value_cols = [name for name in right.columns if name not in by]
    match_struct = F.struct(
        right_time,
        *prefer,
        *(name for name in value_cols if name not in (right_time, *prefer)),
    )
    effective_from = F.window(
        F.col(right_time) - F.expr("INTERVAL 1 MICROSECOND"), tick
    )["end"]
    current_and_next_bucket = F.array(
        F.struct(F.col("_span.start").alias("_bucket"), F.col("_moment")),
        F.struct(
            F.col("_span.end").alias("_bucket"), F.col("_span.end").alias("_moment")
        ),
    )
    candidates = (
        right.select(*by, match_struct.alias("_match"), effective_from.alias("_moment"))
        .withColumn("_span", F.window("_moment", tolerance))
        .select(*by, "_match", F.inline(current_and_next_bucket))
        .groupBy(*by, "_bucket", "_moment")
        .agg(F.max("_match").alias("_match"))
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        bucket_exprs = {
            "_bucket": F.window(left_time, tolerance)["start"],
            "_moment": F.col(left_time),
        }
        return df.dropna(subset=[*by, left_time]).withColumns(bucket_exprs)

    skew_reference = assign_buckets(left if sized_like is None else sized_like)
    probes, candidates = salt_hot_keys(
        assign_buckets(left), candidates, [*by, "_bucket"], skew_reference
    )
    timeline = candidates.unionByName(probes, allowMissingColumns=True).withColumn(
        "_is_probe", F.col("_match").isNull()
    )
    bucket_window = Window.partitionBy(*by, "_bucket", SALT).orderBy(
        "_moment", "_is_probe"
    )
    latest_match = F.last("_match", ignorenulls=True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_bound = F.col(left_time) - F.expr(f"INTERVAL '{tolerance}'")
    return (
        timeline.withColumn("_match", latest_match)
        .where(F.col("_is_probe") & (F.col("_match")[right_time] >= lower_bound))
        .select(
            *left.columns, *(F.col("_match")[name].alias(name) for name in value_cols)
        )
    )


def asof_join_daily(
    left: DataFrame,
    right: DataFrame,
    left_date: str,
    right_date: str,
    *,
    by: Sequence[str] = (),
    max_age: int = 1,
) -> DataFrame:
    """Join like :func:`asof_join` on dates, where ``right`` has one row per date and ``max_age`` is in days.

    Each right row is exploded to every date it can match, which turns the range search into an equi-join on date.
    """
    value_cols = [name for name in right.columns if name not in by]
    valid_dates = F.explode(
        F.sequence(F.col(right_date), F.date_add(right_date, max_age))
    )
    latest_per_date = (
        right.withColumn(left_date, valid_dates)
        .groupBy(*by, left_date)
        .agg(*(F.max_by(name, right_date).alias(name) for name in value_cols))
    )
    return join_lookup(left, latest_per_date, [*by, left_date]).select(
        *left.columns, *value_cols
    )
