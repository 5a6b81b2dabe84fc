"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in threads that inherit the caller's job group and tags; return results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def load_concurrently(
    spark: SparkSession, data_dir: str, *loaders: Callable[[SparkSession, str], Any]
) -> list[Any]:
    """Load a job's independent inputs, such as news and prices, using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda loader: loader(spark, data_dir), loaders)
