"""Helpers for converting between Arrow batches and NumPy arrays on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an array column by splitting ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vector_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an array column with one array per row."""
    return to_list_array(matrix.ravel(), np.full(*matrix.shape))


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes for storage in a binary column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_py(), options=options).read_all()


def iter_groups(table: pa.Table, key: str) -> Iterator[tuple[object, pa.Table]]:
    """Group by the non-null column ``key`` and yield ``(value, rows)`` pairs."""
    if table.num_rows == 0:
        return
    encoded = table[key].combine_chunks().dictionary_encode()
    values = encoded.dictionary.to_pylist()
    if len(values) == 1:
        yield values[0], table
        return
    codes = encoded.indices.to_numpy()
    group_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for value, indices in zip(values, group_indices, strict=True):
        yield value, table.take(indices)


def iter_row_slices(n_rows: int, block_size: int) -> Iterator[slice]:
    """Split ``n_rows`` rows into slices, so that intermediate matrices fit in the CPU cache."""
    step = max(1, block_size)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Augment both matrices so the dot product of a row from each is their squared distance."""
    left_sq_norms, right_sq_norms = (
        np.square(matrix).sum(axis=1) for matrix in (left, right)
    )
    augmented_left = np.column_stack([left, left_sq_norms, np.ones(len(left))])
    return augmented_left, np.column_stack(
        [-2 * right, np.ones(len(right)), right_sq_norms]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, subject to rounding error."""
    augmented_left, augmented_right = distance_factors(left, right)
    return augmented_left @ augmented_right.T


def quantize(points: np.ndarray) -> np.ndarray:
    """Round standardised vectors to multiples of 2 ** -16 so their dot products are exact.

    This makes a row's matrix product result independent of its position in the batch.
    """
    return np.round(points * 2**16) / 2**16
