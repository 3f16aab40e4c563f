"""Conversions between Arrow and NumPy, and array utilities shared by the task kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels process input in chunks of about this many elements so each chunk fits in the CPU cache.
CHUNK_CELLS = 1 << 17
CACHE_LINE_BYTES = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap `values` in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def to_blob(values: np.ndarray) -> pa.BinaryArray:
    """Serialize an array to a single-row binary column, which Spark treats as opaque bytes."""
    return pa.array([values.tobytes()], pa.binary())


def from_blob(blob: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    """Deserialize a blob written by `to_blob` into a flat array."""
    return np.frombuffer(blob.as_buffer(), dtype)


def table_to_blob(table: pa.Table) -> pa.BinaryArray:
    """Serialize a table and its schema to a single-row binary column using Arrow IPC."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def table_from_blob(blob: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `table_to_blob`."""
    return pa.ipc.open_stream(blob.as_buffer()).read_all()


def index_in(value_set: pa.Array, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true elements. Much faster than `np.nonzero` for sparse masks."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy so SIMD instructions do not cross cache line boundaries."""
    buffer = np.empty(values.nbytes + CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape,
        values.dtype,
        buffer,
        offset=-buffer.ctypes.data % CACHE_LINE_BYTES,
    )
    aligned[...] = values
    return aligned


def iter_row_chunks(
    num_rows: int, num_cols: int, chunk_size: int = CHUNK_CELLS
) -> Iterator[slice]:
    """Yield row slices of about `chunk_size` elements each, given `num_cols` elements per row."""
    step = max(1, chunk_size // max(num_cols, 1))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def iter_weighted_chunks(
    weights: np.ndarray, chunk_size: int = CHUNK_CELLS
) -> Iterator[slice]:
    """Yield row slices whose `weights` sum to about `chunk_size`."""
    starts = run_starts((np.cumsum(weights) - weights) // chunk_size)
    return (
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    )


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def ranks_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its run of equal keys."""
    starts = run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each row slice of `left` with its squared Euclidean distances to all rows of `right`.

    Computes |x|^2 - 2xy + |y|^2 in one matrix product, so rounding may turn a true zero into +/-1e-14.
    """
    left, right = left_distance_factor(left), right_distance_factor(right)
    return (
        (row_slice, left[row_slice] @ right)
        for row_slice in iter_row_chunks(len(left), right.shape[1])
    )


def left_distance_factor(points: np.ndarray) -> np.ndarray:
    """Build the matrix whose product with `right_distance_factor` of other points gives pairwise squared distances."""
    return np.column_stack([-2 * points, (points**2).sum(axis=1), np.ones(len(points))])


def right_distance_factor(points: np.ndarray) -> np.ndarray:
    """Build the right-hand matrix of the squared distance product. See `left_distance_factor`."""
    return np.vstack([points.T, np.ones(len(points)), (points**2).sum(axis=1)])


def nearest_centroid_indices(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for _, distances in squared_distances(points, centroids)
        ]
    )


def sum_rows_by_label(
    labels: np.ndarray, matrix: np.ndarray, num_labels: int
) -> np.ndarray:
    """Sum matrix rows by label. Labels range from 0 to `num_labels` - 1."""
    return np.column_stack(
        [np.bincount(labels, column, num_labels) for column in matrix.T]
    )
