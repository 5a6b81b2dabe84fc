"""Arrow-to-NumPy conversion for code that runs in Python workers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, missing: float
) -> np.ndarray:
    """Stack one or more equal-length vectors into a float64 matrix; null and non-finite values become ``missing``."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, np.float64(missing)).reshape(
        len(vectors), -1
    )
