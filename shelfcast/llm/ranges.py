"""Vectorized operations on half-open ranges and on ragged arrays stored as flat values with row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray, positions: np.ndarray | None = None) -> np.ndarray:
    """Return the row index for each of ``positions``, or for every position if omitted."""
    if positions is None:
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def members(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand each range into its positions and concatenate them in input order."""
    lengths = stops - starts
    positions = np.repeat(stops - np.cumsum(lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    order = np.argsort(starts)
    boundaries = np.maximum.accumulate(
        np.column_stack([starts[order], stops[order]]).ravel()
    )
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of true values, split at row boundaries."""
    padded = np.concatenate([[False], mask, [False]])
    prev, curr = padded[:-1], padded[1:]
    is_boundary = prev != curr
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & curr), np.flatnonzero(is_boundary & prev)


def batch_slices(lengths: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Group consecutive rows into batches. A batch's total length may exceed ``batch_size`` by less than its last row."""
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // batch_size)
    ).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([*batch_starts, len(lengths)])
    )


def window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a boolean mask of the positions where a window can start without crossing the end of its row."""
    return coverage_mask(
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1),
        offsets[-1],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
