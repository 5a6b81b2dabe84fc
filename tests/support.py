"""Helpers for building small inputs and comparing results."""

import inspect
import math
import tracemalloc
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerpress import plans
from tickerpress.plans.statements import load_statement
from tickerpress.session import MAX_GROUP_ROWS
from tickerpress.sources.tables import SCHEMAS

# Force small inputs through the large-scale code paths: no broadcast joins, multi-partition sorts and hot keys.
# The session time zone observes daylight saving time, which must not affect any result.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    "spark.sql.session.timeZone": "America/New_York",
    MAX_GROUP_ROWS: 20,
}


def make_input_table(name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow input table from tuples in column order or from dicts. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows), SCHEMAS[name])


def write_inputs(folder: Path, tables: dict[str, list]) -> str:
    """Write each input table as two Parquet files. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                make_input_table(name, rows[part::2]),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


class JobResults:
    """Run jobs concurrently, which is several times faster than running them sequentially on small inputs.

    Each job writes to ``<folder>/<name>``. A job's exception is raised only in the tests that access its result.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: Path, names: Iterable[str]
    ):
        def run_job(name: str) -> pa.Table:
            job = getattr(plans, name)
            output_args = (
                [folder / name]
                if "output_dir" in inspect.signature(job).parameters
                else []
            )
            return job(spark, data_dir, *output_args).toArrow()

        self.data_dir, self.folder = data_dir, folder
        with ThreadPoolExecutor(6) as pool:
            self._results = {name: pool.submit(run_job, name) for name in names}

    def table(self, name: str) -> pa.Table:
        return self._results[name].result()

    def frame(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()

    def rows(self, name: str) -> list[Row]:
        return sorted(Row(**row) for row in self.table(name).to_pylist())

    def written(self, name: str, table: str) -> pa.Table:
        return pq.read_table(self.folder / name / table)

    def detail(self, name: str, suffix: str) -> pa.Table:
        return self.written(name, f"{name}_{suffix}")


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(sql))


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL statements in DuckDB to produce input for a brute-force check."""
    return run_duckdb_query(load_statement(name), data_dir).to_pandas()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_key(row: tuple, float_mask: list[bool]) -> tuple:
    exact = [repr(value) for value, is_float in zip(row, float_mask) if not is_float]
    rounded = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [
        "double" in str(field.type) or "float" in str(field.type)
        for field in table.schema
    ]
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: _sort_key(row, float_mask),
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    if (
        isinstance(left, (list, tuple))
        and isinstance(right, (list, tuple))
        and left != right
    ):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: list
) -> list:
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"index int, x {data_type}")
    return [
        value
        for _, value in sorted(
            df.select("index", expression).collect(), key=lambda row: row[0]
        )
    ]


def read_csv_output(folder: Path, **options) -> pd.DataFrame:
    """Read all part files of a CSV table with pandas, so the check is independent of Spark's parser."""
    return pd.concat(
        [pd.read_csv(part, **options) for part in sorted(folder.glob("part-*"))],
        ignore_index=True,
    )


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    positives, negatives = (
        [s for y, s in zip(labels, scores) if y == label] for label in (1, 0)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame checkpointed, written or collected to Arrow within the block."""
    physical_plans = []
    df_class = type(spark.range(1))

    def with_plan_recording(action):
        def wrapper(target, *args, **kwargs):
            physical_plans.append(
                get_physical_plan(
                    target if isinstance(target, df_class) else target._df
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in (
            (df_class, ["checkpoint", "toArrow"]),
            (DataFrameWriter, ["save", "parquet"]),
        ):
            for name in method_names:
                patch.setattr(cls, name, with_plan_recording(getattr(cls, name)))
        yield physical_plans


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the Spark jobs started since entering the block."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    yield lambda: scheduler.numTotalJobs() - initial_job_count


@contextmanager
def shuffled_join_groups(spark: SparkSession) -> Iterator[list[int]]:
    """Record the maximum left-side row count per join key for each merge-hinted (non-broadcast) join in the block."""
    max_group_sizes = []
    df_class = type(spark.range(1))
    original_join = df_class.join

    def join_spy(left, right, on=None, how=None):
        join_keys = [on] if isinstance(on, str) else on
        if isinstance(
            join_keys, list
        ) and "strategy=merge" in right._jdf.queryExecution().analyzed().simpleString(
            1
        ):
            max_group_sizes.append(
                left.groupBy(*join_keys)
                .agg(F.count("*").alias("n"))
                .agg(F.max("n"))
                .first()[0]
                or 0
            )
        return original_join(left, right, on, how)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "join", join_spy)
        yield max_group_sizes
