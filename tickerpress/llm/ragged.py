"""Ragged NumPy arrays for batches of texts, words and features, so tasks can avoid per-word Python loops."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SLICE_ROWS = 4096


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.rows, dtype=np.int32), self.lengths)

    def between(self, start: int, end: int) -> "Ragged":
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which has one entry per value."""
        non_empty = self.lengths > 0
        totals = np.zeros(self.rows, terms.dtype)
        totals[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return totals

    def distinct(self) -> "Ragged":
        """Return a copy with each row's values sorted and deduplicated."""
        values = self.values.copy()
        for start, end in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.rows, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_ragged_bytes(column: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of a string or binary column. The column must not contain nulls."""
    binary = column.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    unsliced = Ragged(
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int64, binary.offset + len(binary) + 1),
    )
    return unsliced.between(binary.offset, binary.offset + len(binary))


def elements_of(column: pa.Array) -> Ragged:
    """Convert a list column to a ragged array. The column must not contain nulls."""
    return Ragged(
        column.flatten().to_numpy(),
        lengths_to_offsets(pc.list_value_length(column).to_numpy()),
    )


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    """Convert a matrix to a ragged array with the same rows."""
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes`` to bound task memory. An oversized value gets its own slice."""
    if len(column) <= 1 or (column.nbytes <= max_bytes and len(column) <= _SLICE_ROWS):
        yield column
    else:
        yield from iter_slices(column[: len(column) // 2], max_bytes)
        yield from iter_slices(column[len(column) // 2 :], max_bytes)


def count_features(parts: Sequence[Ragged], bits: int) -> tuple[Ragged, np.ndarray]:
    """Build a sparse count matrix: each row's distinct feature indices across all parts, and their counts.

    Feature indices must be less than ``2**bits``.
    """
    num_rows = parts[0].rows
    row_prefixes = (
        np.arange(
            num_rows + 1, dtype=np.uint32 if num_rows << bits < 1 << 32 else np.uint64
        )
        << bits
    )
    keys = np.concatenate(
        [
            np.repeat(row_prefixes[:-1], part.lengths)
            | part.values.astype(row_prefixes.dtype)
            for part in parts
        ]
    )
    keys.sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    run_starts = np.flatnonzero(is_first)
    keys = keys[run_starts[:-1]]
    return Ragged(
        (keys & (1 << bits) - 1).astype(np.intp), np.searchsorted(keys, row_prefixes)
    ), np.diff(run_starts)
