"""Reshaping operators: conforming schemas, unioning tables, and converting between long and wide format."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickerpress.functions.columns import named
from tickerpress.functions.numbers import finite
from tickerpress.functions.vectors import fill_missing_elements
from tickerpress.operators.bars import OHLCV

# Column suffixes of a wide price table, in OHLCV order.
SUFFIXES = ("open", "high", "low", "close", "volume")


def conform(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    first: Sequence[str] = (),
    casts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, rename and cast columns, moving those listed in ``first`` to the front.

    ``casts`` and ``first`` refer to the new column names. Values that cannot be cast become null.
    """
    columns = {
        (rename or {}).get(name, name): named(name) for name in keep or df.columns
    }
    for name, data_type in (casts or {}).items():
        columns[name] = columns[name].try_cast(data_type)
    return df.select(
        *(columns[name].alias(name) for name in dict.fromkeys([*first, *columns]))
    )


def fill_missing(
    df: DataFrame, columns: Sequence[str], fill_value: float = 0.0
) -> DataFrame:
    """Replace null and non-finite numbers with ``fill_value`` in scalar columns and inside vectors."""

    def fill_column(name: str):
        if isinstance(df.schema[name].dataType, ArrayType):
            return fill_missing_elements(named(name), fill_value)
        return F.coalesce(finite(named(name)), F.lit(fill_value))

    return df.withColumns({name: fill_column(name) for name in columns})


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each table's key in ``source_col``. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(key).alias(source_col), "*") for key, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def melt_metrics(df: DataFrame, by: str, metrics: Sequence[str]) -> DataFrame:
    """Unpivot to one row per group and ``metric`` with its ``metric_value``, keeping null values."""
    return df.unpivot(by, list(metrics), "metric", "metric_value")


def vector_to_columns(
    df: DataFrame, vector_col: str, prefix: str, width: int | None = None
) -> DataFrame:
    """Replace a vector with columns ``<prefix>1`` to ``<prefix><width>``. ``width`` defaults to the maximum length."""
    if width is None:
        width = df.agg(F.max(F.array_size(vector_col))).first()[0] or 0
    element_exprs = [
        f"get(`{vector_col}`, {index}) AS `{prefix}{index + 1}`"
        for index in range(width)
    ]
    return df.selectExpr("*", *element_exprs).drop(vector_col)


def select_features(
    df: DataFrame,
    prefix: str = "",
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return the feature column names selected by any combination of ``include``, ``prefix`` and ``exclude``."""
    candidates = df.columns if include is None else include
    return [
        name for name in candidates if name.startswith(prefix) and name not in exclude
    ]


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Replace the feature columns with a single array of doubles, in the given order."""
    return df.withColumn(
        output_col, F.array(*(named(feature).cast("double") for feature in features))
    ).drop(*features)


def pivot_bars_to_wide(
    bars: DataFrame, labels: Mapping[str, str], suffixes: Sequence[str] = SUFFIXES
) -> DataFrame:
    """Pivot the bars of the symbols in ``labels`` to one row per ``bar_time``, with ``<label>_<suffix>`` columns.

    Uses a single aggregation instead of an outer join per symbol. A symbol's columns are null where it has no bar.
    """
    filtered_df = bars.where(F.col("symbol").isin(*labels))
    price_map = F.map_from_entries(F.collect_list(F.struct("symbol", F.struct(*OHLCV))))
    packed_df = filtered_df.groupBy("bar_time").agg(price_map.alias("bars"))
    price_cols = [
        F.try_element_at("bars", F.lit(symbol))[field].alias(f"{label}_{suffix}")
        for symbol, label in labels.items()
        for field, suffix in zip(OHLCV, suffixes)
    ]
    return packed_df.select("bar_time", *price_cols)


def discover_series(columns: Sequence[str]) -> dict[str, list[str]]:
    """Map each label that has all five OHLCV columns to those columns, in order. Suffixes are case-insensitive."""
    cols_by_label: dict[str, dict[str, str]] = {}
    for column in columns:
        label, _, suffix = column.rpartition("_")
        if label and suffix.lower() in SUFFIXES:
            cols_by_label.setdefault(label, {})[suffix.lower()] = column
    complete_series = {
        label: cols
        for label, cols in cols_by_label.items()
        if len(cols) == len(SUFFIXES)
    }
    return {
        label: [cols[suffix] for suffix in SUFFIXES]
        for label, cols in complete_series.items()
    }


def wide_bars_to_long(df: DataFrame, time_col: str = "bar_time") -> DataFrame:
    """Invert :func:`pivot_bars_to_wide`, returning one row per time and detected ``label``, including all-null bars."""
    # Alias columns by position because Spark cannot distinguish names that differ only in case.
    aliases = {name: f"_{index}" for index, name in enumerate(df.columns)}
    series = [
        F.struct(F.lit(label), *map(aliases.get, cols))
        for label, cols in discover_series(df.columns).items()
    ]
    fields = ", ".join(
        f"{name}: {'bigint' if name == 'volume' else 'double'}" for name in OHLCV
    )
    bar_type = f"struct<label: string, {fields}>"
    bars = F.array(*(bar.cast(bar_type) for bar in series)).cast(f"array<{bar_type}>")
    return df.toDF(*aliases.values()).select(
        F.col(aliases[time_col]).alias("bar_time"), F.inline(bars)
    )
