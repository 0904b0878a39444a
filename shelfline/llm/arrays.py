"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def mark_group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Whether each row differs in ``keys`` from the row before it. Keys must not be null."""
    starts = np.arange(len(rows)) == 0
    for key in keys:
        starts[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy()
    return starts


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], size: int
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by ``keys`` into tables of about ``size`` rows.

    The group at the end of a table is carried over into the next, so no group is divided.
    """
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            rows = pa.Table.from_batches(held)
            if last_start := int(np.flatnonzero(mark_group_starts(rows, keys))[-1]):
                yield rows.slice(0, last_start)
                held = rows.slice(last_start).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every position in each half-open range: the number of its range, and the position."""
    sizes = ends - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(sizes))[owners]


def iter_slices(count: int, size: int) -> Iterator[slice]:
    """Slices of ``size`` that cover ``count`` items."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def longest(*columns: pa.Array | pa.ChunkedArray) -> int:
    """The length of the longest list in some columns, and at least 1."""
    return max(
        1, *(pc.max(pc.list_value_length(lists)).as_py() or 0 for lists in columns)
    )


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type, filler: int = 0
) -> np.ndarray:
    """Lists without nulls as the rows of a matrix, filled up with ``filler`` to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width), filler, dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
