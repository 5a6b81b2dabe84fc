"""Scalable order-dependent operations: row numbering, running totals and trailing windows.

A standard window processes each group, or the whole table if it has no partition key, in a single task. Here rows
are range-partitioned on the full sort key into evenly sized slices, so a hot symbol, date or timestamp spans several
slices. Only per-slice summaries need to be combined. Every ``order`` must be a total ordering, with no ties.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickerpress.functions.columns import ColumnOrName
from tickerpress.operators.joins import Lookup, join_lookup
from tickerpress.scratch import materialize
from tickerpress.session import max_group_rows, shuffle_partitions

Order = Sequence[ColumnOrName]

_SLICE = "_slice"
_POSITION = "_position"
_CHUNK = "_chunk"

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

CHUNK_ROWS = 1024


def _sorted_slices(df: DataFrame, order: Order, drop: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort the rows, adding each row's slice (partition ID) and position within it.

    The result is checkpointed so that the sampled range boundaries stay stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).drop(*drop)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        sorted_df.withColumns({_SLICE: F.spark_partition_id(), _POSITION: position})
    )


def _join_slice_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the summary on group and slice, using a struct key to make the join null-safe."""
    key = F.struct(*by, _SLICE)
    return join_lookup(
        df.withColumn("_part", key),
        summary_df.withColumn("_part", key).drop(*by, _SLICE),
        ["_part"],
    )


def number_rows(
    df: DataFrame, order: Order, name: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive global row numbers 1..N. The result is materialized with its partitions in sort order.

    ``drop`` lists columns that are only needed for sorting.
    """
    sliced_df = _sorted_slices(df, order, drop)
    slice_sizes = dict(map(tuple, sliced_df.groupBy(_SLICE).count().collect()))
    offsets = [1]
    for slice_id in range(max(slice_sizes, default=0)):
        offsets.append(offsets[-1] + slice_sizes.get(slice_id, 0))
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col(_SLICE))
    return sliced_df.withColumn(name, offset + F.col(_POSITION)).drop(_SLICE, _POSITION)


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order: Order, name: str, size_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``name`` and the group's row count as ``size_col``."""
    sliced_df = _sorted_slices(df, [*by, *order])
    group_window = Window.partitionBy(*by)
    stats_df = sliced_df.groupBy(*by, _SLICE).agg(
        F.count("*").alias("_rows"), F.max(_POSITION).alias("_last")
    )
    summary_df = stats_df.select(
        *by,
        _SLICE,
        (F.sum("_rows").over(group_window.orderBy(_SLICE)) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias(size_col),
    )
    row_number = F.col(_POSITION) + F.col("_shift")
    return _join_slice_summary(sliced_df, summary_df, by).select(
        *df.columns, row_number.alias(name), size_col
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add a running total ``<col>_so_far`` and a group total ``<col>_total`` for each of ``value_cols``.

    The running total includes the current row. Values must be non-null.
    """
    sliced_df = _sorted_slices(df, [*by, *order])
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = sliced_df.groupBy(*by, _SLICE).agg(
        *(F.sum(col).alias(col) for col in value_cols)
    )
    summary_df = slice_totals_df.select(
        *by,
        _SLICE,
        *(
            F.coalesce(F.sum(col).over(preceding_window), F.lit(0)).alias(
                f"_before_{col}"
            )
            for col in value_cols
        ),
        *(F.sum(col).over(group_window).alias(f"{col}_total") for col in value_cols),
    )
    slice_window = (
        Window.partitionBy(*by, _SLICE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = sliced_df.withColumns(
        {f"_within_{col}": F.sum(col).over(slice_window) for col in value_cols}
    )
    return _join_slice_summary(partial_sums_df, summary_df, by).select(
        *df.columns,
        *(
            (F.col(f"_before_{col}") + F.col(f"_within_{col}")).alias(f"{col}_so_far")
            for col in value_cols
        ),
        *(f"{col}_total" for col in value_cols),
    )


def with_lookback(
    df: DataFrame,
    row_number_col: str,
    lookback_rows: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate window functions that look back at most ``lookback_rows`` rows, over a sequence of any length.

    ``row_number_col`` must hold consecutive row numbers, as from :func:`number_rows`, with each group contiguous.
    Rows are split into small overlapping chunks, each prefixed with the last rows of the previous chunk.
    ``window_fn`` receives the chunked rows and the window spec. The overlap rows are dropped afterwards.
    """
    chunk_size = max(CHUNK_ROWS, 8 * lookback_rows)
    primary_chunk = F.expr(f"{row_number_col} div {chunk_size}")
    last_chunk = F.expr(f"({row_number_col} + {lookback_rows}) div {chunk_size}")
    chunked_df = df.withColumn(_CHUNK, F.explode(F.sequence(primary_chunk, last_chunk)))
    window = Window.partitionBy(_CHUNK, *by).orderBy(row_number_col)
    return (
        window_fn(chunked_df, window).where(F.col(_CHUNK) == primary_chunk).drop(_CHUNK)
    )


def _time_slices(
    df: DataFrame, time: str, proxy_df: DataFrame, n_slices: int
) -> DataFrame:
    """Assign each row to one of ``n_slices`` time slices by binary search on approximate quantiles of ``proxy_df``."""
    probabilities = F.from_json(
        F.lit(str([index / n_slices for index in range(n_slices)])), "array<double>"
    )
    quantiles = F.percentile_approx(time, probabilities, 10 * n_slices).cast(
        "array<string>"
    )
    bounds_csv = proxy_df.agg(F.array_join(quantiles, ",")).first()[0]
    lower_bounds = F.split(F.lit(bounds_csv), ",").cast(
        ArrayType(df.schema[time].dataType)
    )
    df = df.withColumn(_SLICE, F.lit(0))
    for bit in reversed(range(n_slices.bit_length())):
        candidate_slice = F.col(_SLICE) + (1 << bit)
        meets_lower_bound = F.get(lower_bounds, candidate_slice) <= F.col(time)
        df = df.withColumn(
            _SLICE, F.when(meets_lower_bound, candidate_slice).otherwise(F.col(_SLICE))
        )
    return df


def apply_series_window(
    df: DataFrame,
    by: str,
    time: str,
    lookback_rows: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Evaluate window functions that look back at most ``lookback_rows`` rows, over each group's time series.

    Times must be unique within a group. Rows are shuffled once. Skewed groups are split into time slices, and only
    the first and last ``lookback_rows`` rows of each slice are regrouped to compute results across slice boundaries.
    ``proxy_df`` is a cheaper table with a similar distribution of groups and times; it only affects load balancing.
    """
    proxy_df = df if proxy_df is None else proxy_df
    limit = max_group_rows(df.sparkSession)
    hot = Lookup(
        proxy_df.groupBy(by).count().where(F.col("count") > limit),
        [by],
        rows=F.sum("count"),
    )
    group_window = Window.partitionBy(by).orderBy(time)
    if hot.is_empty:
        return window_fn(df, group_window)
    n_slices = min(
        -(-hot.measured["rows"] // limit), shuffle_partitions(df.sparkSession)
    )
    sliced_df = _time_slices(
        df.join(hot.hinted, by, "left"),
        time,
        proxy_df.join(hot.hinted, by, "left_semi"),
        n_slices,
    )
    sliced_df = sliced_df.select(
        *df.columns, F.when(F.col("count").isNotNull(), F.col(_SLICE)).alias(_SLICE)
    )
    slice_window = Window.partitionBy(by, _SLICE).orderBy(time)
    edges = {
        "_opens": F.lag(time, lookback_rows),
        "_closes": F.lead(time, lookback_rows),
    }
    is_split = F.col(_SLICE).isNotNull()
    flagged_df = sliced_df.withColumns(
        {
            name: is_split & col.over(slice_window).isNull()
            for name, col in edges.items()
        }
    )
    interior_df = window_fn(flagged_df, slice_window).where(~F.col("_opens"))
    boundary_df = window_fn(
        flagged_df.where(F.col("_opens") | F.col("_closes")), group_window
    ).where("_opens")
    return interior_df.unionByName(boundary_df).drop(_SLICE, *edges)


def sort_by_time(
    df: DataFrame, order: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort by the given time columns with nulls last, optionally returning only the first ``limit`` rows."""
    sorted_df = df.orderBy(*(F.asc_nulls_last(name) for name in order))
    return sorted_df if limit is None else sorted_df.limit(limit)
