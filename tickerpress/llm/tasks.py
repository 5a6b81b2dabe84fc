"""Helpers for running vectorized code in Spark tasks: model broadcasts, Arrow UDFs and tree aggregation."""

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.llm.ragged import SLICE_BYTES, iter_slices
from tickerpress.llm.tables import unique_column_name
from tickerpress.session import compute_partitions

Summary = TypeVar("Summary")

_MERGE_FAN_IN = 32


class _PickleByValue:
    """Unpickles to the wrapped value. Classes are pickled by value, so executors do not need the package installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a column, ``slice_bytes`` at a time, never splitting a value. No other column leaves the JVM."""

    def apply(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(batch, slice_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter that reads its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def stream_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like :func:`map_slices`, but yield each slice's result immediately. Use for outputs as large as the input text.

    Spark runs each such column in its own Python worker, whereas :func:`map_slices` columns share one.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def tree_aggregate(
    df: DataFrame,
    summarize_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[Summary]],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Reduce ``df`` to one summary of bounded size, or to ``None`` if ``summarize_partition`` yields nothing.

    Summaries are merged within each task and then tree-reduced, so only the final one is collected to the driver.
    """

    def merge_summaries(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    def merge_serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_summaries(
            pickle.loads(summary.as_py())
            for batch in batches
            for summary in batch["summary"]
        )

    partials = df.mapInArrow(
        lambda batches: merge_summaries(summarize_partition(batches)), "summary binary"
    )
    num_partitions = compute_partitions(df.sparkSession)
    while True:
        num_partitions = -(-num_partitions // _MERGE_FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_serialized, "summary binary"
        )
        if num_partitions == 1:
            return next((pickle.loads(row.summary) for row in partials.collect()), None)
