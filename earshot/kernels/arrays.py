"""Helpers for converting between Arrow list columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and per-row lengths. Null lists have length 0."""
    lengths = pc.fill_null(pc.list_value_length(column), 0)
    return np.asarray(pc.list_flatten(column)), np.asarray(lengths, dtype=np.int64)


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(column), dtype=np.float64).reshape(
        len(column), width
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])
    return starts, np.diff(starts, append=len(values))


def index_within_run(values: np.ndarray) -> np.ndarray:
    """Return each value's 0-based index within its run of consecutive equal values."""
    return concat_ranges(0, find_runs(values)[1])


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def concat_and_clear(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate ``chunks``, emptying the list while copying to reduce peak memory."""
    end = sum(map(len, chunks))
    result = np.empty((end, *chunks[0].shape[1:]), chunks[0].dtype)
    while chunks:
        chunk = chunks.pop()
        result[end - len(chunk) : end] = chunk
        end -= len(chunk)
    return result


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``target_rows`` rows without splitting a run of equal ``key`` values."""
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        n_buffered += len(batch)
        split_index = (
            find_runs(batch[key].to_numpy())[0][-1] if n_buffered >= target_rows else 0
        )
        if split_index:
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer, n_buffered = [], len(batch) - split_index
        buffer.append(batch[split_index:])
    if buffer:
        yield pa.Table.from_batches(buffer)
