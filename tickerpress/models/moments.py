"""Mergeable first and second moments per group and fold: the sufficient statistics for a linear model."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpress.arrays import vectors_to_matrix
from tickerpress.session import max_fit_cells

_FAN_IN = 256
# Computing moments copies the rows, so limit a task to roughly this many cells at a time.
_CHUNK_CELLS = 1_000_000
# Size limit for a task's accumulated moments, as a multiple of ``spark.tickerpress.maxFitCells``.
_MAX_FITS_IN_MEMORY = 5
_SCHEMA = "group string, fold int, origin int, moments binary"


def unpack_symmetric(triangle: np.ndarray, width: int) -> np.ndarray:
    """Rebuild a symmetric matrix from its lower triangle in row-major order."""
    matrix = np.empty((width, width))
    lower_mask = np.tri(width, dtype=bool)
    matrix[lower_mask] = matrix.T[lower_mask] = triangle
    return matrix


def _compact(factor: np.ndarray) -> np.ndarray:
    """Return the factor if it is the smaller representation, otherwise expand it to the scatter matrix."""
    return factor if 2 * len(factor) < factor.shape[1] else factor.T @ factor


@dataclass(frozen=True)
class Moments:
    """Row count, means, minima, maxima and centred cross products of a matrix whose last column is the target.

    ``spread`` holds the scatter matrix, or a low-rank factor of it when there are few rows and many features.
    """

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, overwrite: bool = False) -> "Moments":
        """Compute the moments of a matrix. With ``overwrite``, centre it in place to avoid a copy."""
        mean = matrix.mean(axis=0)
        low = matrix.min(axis=0)
        high = matrix.max(axis=0)
        return cls(
            len(matrix),
            mean,
            low,
            high,
            _compact(np.subtract(matrix, mean, out=matrix if overwrite else None)),
        )

    @property
    def is_factored(self) -> bool:
        return len(self.spread) < len(self.mean)

    def scatter(self) -> np.ndarray:
        return self.spread.T @ self.spread if self.is_factored else self.spread

    def merge(self, other: "Moments") -> "Moments":
        """Merge two sets of moments, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = delta * math.sqrt(self.n * other.n / n)
        if self.is_factored and other.is_factored:
            spread = _compact(np.vstack([self.spread, other.spread, correction]))
        else:
            spread = self.scatter() + other.scatter() + np.outer(correction, correction)
        mean = self.mean + delta * (other.n / n)
        return Moments(
            n,
            mean,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            spread,
        )

    def to_bytes(self) -> bytes:
        cells = (
            self.spread.ravel()
            if self.is_factored
            else self.spread[np.tri(len(self.mean), dtype=bool)]
        )
        return np.concatenate(
            [[self.n, *self.spread.shape], self.mean, self.low, self.high, cells]
        ).tobytes()

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Moments":
        values = np.frombuffer(packed)
        n, rows, width = map(int, values[:3])
        mean, low, high, cells = np.split(values[3:], [width, 2 * width, 3 * width])
        return cls(
            n,
            mean,
            low,
            high,
            (
                cells.reshape(rows, width)
                if rows < width
                else unpack_symmetric(cells, width)
            ),
        )

    def standardized(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature correlation matrix, standardised feature-target covariances and feature scales.

        The scale is the inverse of the population standard deviation, or 0 for a constant feature.
        """
        covariance = self.scatter() / self.n
        has_variance = (self.low < self.high) & (covariance.diagonal() > 0)
        scale = np.divide(
            1,
            np.sqrt(covariance.diagonal()),
            out=np.zeros(len(has_variance)),
            where=has_variance,
        )[:-1]
        return (
            covariance[:-1, :-1] * np.outer(scale, scale),
            covariance[:-1, -1] * scale * has_variance[-1],
            scale,
        )

    def squared_errors(
        self, intercepts: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        """Return the residual sum of squares for each of the given linear models."""
        weights = np.column_stack([-coefficients, np.ones(len(coefficients))])
        centered_rss = np.einsum("ij,ij->i", weights @ self.scatter(), weights)
        return (
            np.maximum(centered_rss, 0.0)
            + self.n * (weights @ self.mean - intercepts) ** 2
        )


def _moments_row(
    group: str, fold: int, origin: int, moments: Moments
) -> pa.RecordBatch:
    int_columns = [pa.array([value], pa.int32()) for value in (fold, origin)]
    columns = [
        pa.array([group], pa.string()),
        *int_columns,
        pa.array([moments.to_bytes()], pa.binary()),
    ]
    return pa.record_batch(columns, names=["group", "fold", "origin", "moments"])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Stream Arrow batches as zero-copy slices of up to :data:`_CHUNK_CELLS` cells, without buffering.

    For very wide rows a slice may be as large as the scatter matrix, which every slice has to update.
    """
    chunk_size = max(_CHUNK_CELLS // width, width)
    return (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def accumulate_moments(
    matrices: Iterable[tuple[tuple, np.ndarray]], max_cells: int
) -> Iterator[tuple[tuple, Moments]]:
    """Aggregate matrices into one :class:`Moments` per key, flushing whenever the total size exceeds ``max_cells``.

    Each input matrix is overwritten in place and released before the next one is read.
    """
    buffer: dict[tuple, Moments] = {}
    buffered_cells = 0
    for key, matrix in matrices:
        existing = buffer.get(key)
        incoming = Moments.of(matrix, overwrite=True)
        del matrix
        buffer[key] = existing.merge(incoming) if existing else incoming
        buffered_cells += buffer[key].spread.size - (
            existing.spread.size if existing else 0
        )
        if buffered_cells > max_cells:
            yield from buffer.items()
            buffer, buffered_cells = {}, 0
    while buffer:
        yield buffer.popitem()


def _fold_matrices(chunk: pa.RecordBatch) -> Iterator[tuple[tuple, np.ndarray]]:
    """Lazily yield a new matrix per group and fold, so at most two copies of the chunk exist at a time."""
    padded_features = np.pad(
        vectors_to_matrix(chunk["features"], missing=0.0), [(0, 0), (0, 1)]
    )

    def build_matrix(rows: pa.Array, targets: pa.Array) -> np.ndarray:
        matrix = padded_features[rows.to_numpy()]
        matrix[:, -1] = targets.to_numpy()
        return matrix

    uses = pa.Table.from_struct_array(chunk["uses"].flatten())
    uses = uses.append_column("row", pc.list_parent_indices(chunk["uses"]))
    folds = uses.group_by(["group", "fold"], use_threads=False).aggregate(
        [("row", "list"), ("target", "list")]
    )
    for group, fold, rows, targets in zip(
        folds["group"], folds["fold"], folds["row_list"], folds["target_list"]
    ):
        yield (group.as_py(), fold.as_py(), chunk["origin"][0].as_py()), build_matrix(
            rows.values, targets.values
        )


def _merge_parts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials = (
        Moments.from_bytes(packed.as_py())
        for batch in batches
        for packed in batch["moments"]
    )
    yield _moments_row(
        *(value.as_py() for value in key), reduce(Moments.merge, partials)
    )


def compute_fold_moments(rows: DataFrame, width: int, num_partitions: int) -> DataFrame:
    """Return one row per ``group`` and ``fold`` with the serialised :class:`Moments` of its features and target.

    Feature vectors are shared across groups, so each input row holds one ``features`` vector of length ``width``
    (missing values count as 0) and ``uses``, a short array of ``group``, ``fold`` and ``target`` structs. Each task
    computes partial moments per group and fold, which are then merged by tree aggregation. This reduces the data most
    when the ``num_partitions`` partitions of ``rows`` are large and each holds a single fold. Rows are aggregated
    incrementally, so memory use does not grow with partition size.
    """
    max_cells = max_fit_cells(rows.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = chain.from_iterable(map(_fold_matrices, iter_chunks(batches, width)))
        return (
            _moments_row(*key, moments)
            for key, moments in accumulate_moments(
                matrices, _MAX_FITS_IN_MEMORY * max_cells
            )
        )

    partials = rows.select(
        "features", "uses", F.spark_partition_id().alias("origin")
    ).mapInArrow(aggregate_partition, _SCHEMA)
    while True:
        num_partitions = -(-num_partitions // _FAN_IN)
        grouped = partials.withColumn(
            "origin", F.col("origin") % num_partitions
        ).groupBy("group", "fold", "origin")
        partials = grouped.applyInArrow(_merge_parts, _SCHEMA)
        if num_partitions == 1:
            return partials.drop("origin")
