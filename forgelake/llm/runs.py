"""Runs of numbers in one flat array, as Arrow lists store them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Numbers that a task expands at a time; a longer row is handled alone.
BATCH_VALUES = 1 << 18


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for each start and length, joined."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def row_ends(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Offsets of runs of the given lengths: 0 and the end of each."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring offsets."""
    return np.diff(row_ends(values)[offsets])


def list_column(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and row offsets of a list column; a null row is empty."""
    return np.asarray(array.flatten()), row_ends(np.asarray(array.value_lengths().fill_null(0)))


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A column of integer lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(row_ends(lengths).astype(np.int32)), pa.array(values, pa.int32()))


def bounded_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``BATCH_VALUES`` numbers in a list column."""
    ends = np.cumsum(np.asarray(batch.column(column).value_lengths().fill_null(0)), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_VALUES, "right")))
        yield batch.slice(start, stop - start)
        start = stop
