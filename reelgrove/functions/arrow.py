"""Conversions between Arrow columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists), dtype=np.float64)
    return values.reshape(len(lists), values.size // max(len(lists), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of doubles as one binary value.

    Spark copies binary values in bulk, whereas it copies arrays element by element.
    """
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (n_cols * matrix.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), n_rows, buffers)


def unpack_rows(packed: pa.Array) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` into a matrix. Requires at least one row."""
    row_bytes = packed[0].as_buffer().size
    fixed_width = packed.cast(pa.binary(row_bytes))
    shape = (len(fixed_width), row_bytes // 8)
    return np.ndarray(
        shape, np.float64, fixed_width.buffers()[1], fixed_width.offset * row_bytes
    )
