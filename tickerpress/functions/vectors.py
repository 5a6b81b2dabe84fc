"""Vector column functions and embedding feature names. Dimensions are 1-based."""

import math
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpress.functions.columns import ColumnOrName, as_column
from tickerpress.functions.numbers import finite

EMBEDDING_WIDTH = 96


def lagged_name(name: str, lag: int) -> str:
    """Return the name of a column lagged by ``lag`` rows. The suffix always matches the actual offset."""
    return f"{name}_lag{lag}" if lag else name


class EmbeddingFeature(NamedTuple):
    """An embedding dimension from the current row (``emb_59``) or a lagged row (``emb_70_lag1``)."""

    dimension: int
    lag: int = 0

    @property
    def name(self) -> str:
        return lagged_name(f"emb_{self.dimension}", self.lag)

    @classmethod
    def parse(cls, name: str) -> "EmbeddingFeature":
        match = re.fullmatch(r"emb_([1-9][0-9]*)(?:_lag([1-9][0-9]*))?", name)
        if not match:
            raise ValueError(
                f"{name!r} is not an embedding feature such as 'emb_59' or 'emb_70_lag1'."
            )
        return cls(int(match[1]), int(match[2] or 0))


def feature_names(width: int, lags: Iterable[int]) -> list[str]:
    """Return the feature names for all dimensions, grouped by lag."""
    return [
        EmbeddingFeature(dim, lag).name for lag in lags for dim in range(1, width + 1)
    ]


def names_array_literal(names: Iterable[str]) -> Column:
    """Build a constant array of any number of names from a single literal. Names must not contain newlines."""
    return F.split(F.lit("\n".join(names)), "\n")


def dimension(vector: ColumnOrName, dim: int) -> Column:
    """Return dimension ``dim`` as a double, or null if it is missing, null or non-finite."""
    return finite(F.get(vector, dim - 1).cast("double"))


def resize_vector(vector: ColumnOrName, width: int) -> Column:
    """Truncate or null-pad the vector to exactly ``width`` elements. A null vector becomes an array of nulls."""
    padding = F.array_repeat(F.lit(None).cast("float"), width)
    padded = F.coalesce(F.slice(F.concat(vector, padding), 1, width), padding)
    return F.when(F.size(vector) == width, as_column(vector)).otherwise(padded)


def _all_finite(vector: ColumnOrName) -> Column:
    """Check that all elements are finite. Supports codegen, so most vectors skip an interpreted lambda.

    Null elements are caught because ``array_contains`` returns null instead of false when one is present.
    """
    return ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)


def fill_missing_elements(vector: ColumnOrName, fill_value: float = 0.0) -> Column:
    """Cast the vector to doubles and replace null and non-finite elements with ``fill_value``."""
    filled = F.transform(
        vector, lambda element: F.coalesce(finite(element), F.lit(float(fill_value)))
    )
    return F.when(
        _all_finite(vector), as_column(vector).cast("array<double>")
    ).otherwise(filled)


def count_missing(vector: ColumnOrName) -> Column:
    """Count the null and non-finite elements that :func:`fill_missing_elements` would replace."""
    return F.when(_all_finite(vector), 0).otherwise(
        F.size(F.filter(vector, lambda element: finite(element).isNull()))
    )


def sparse_ml_vector(
    size: ColumnOrName, indices: ColumnOrName, values: ColumnOrName
) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values, so any estimator can use term counts."""
    fields = {"type": F.lit(0), "size": size, "indices": indices, "values": values}
    vector_json = F.to_json(
        F.struct(
            F.struct(
                *(as_column(value).alias(name) for name, value in fields.items())
            ).alias("v")
        )
    )
    return F.from_json(vector_json, StructType().add("v", VectorUDT()))["v"]
