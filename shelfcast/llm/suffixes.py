"""Suffix array construction by prefix doubling, longest common prefix (LCP) arrays and LCP intervals."""

from array import array
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.ranges import run_start_mask

_SYMBOLS_PER_BATCH = 2**18


class Refinement(NamedTuple):
    """One prefix-doubling step: ``order`` sorts suffixes by their first ``width`` symbols; ties share a ``rank``."""

    width: int
    order: np.ndarray
    rank: np.ndarray


class LcpIntervals(NamedTuple):
    """Suffix array ranges ``[low, high)`` with a common prefix of length ``depth``.

    The rows adjacent to a range share at most ``outer`` symbols with it. The ranges correspond to the internal nodes
    of the suffix tree, where ``outer`` is the depth of the parent.
    """

    low: np.ndarray
    high: np.ndarray
    depth: np.ndarray
    outer: np.ndarray


def iter_refinements(keys: np.ndarray, width: int = 1) -> Iterator[Refinement]:
    """Yield prefix-doubling steps until no suffixes are tied. The yielded arrays are reused between steps.

    ``keys`` orders the suffixes by their first ``width`` symbols. Only tied suffixes are sorted again.
    """
    size = len(keys)
    order = np.arange(size)
    tied_rows = np.arange(size)
    suffixes = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while True:
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        order[tied_rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(is_group_start * (tied_rows + 1))
        yield Refinement(width, order, rank)
        tied_indices = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(tied_indices):
            return
        tied_rows = tied_rows[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + width, size)]
        width *= 2


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative symbols and the LCP of each suffix with its predecessor.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    at that symbol. Only the remaining (irreducible) pairs are compared, which takes at most ``n log n`` steps in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    order = deque(iter_refinements(symbols), maxlen=1).pop().order
    terminated_symbols = np.append(symbols, -1)
    irreducible_rows = np.flatnonzero(
        run_start_mask(terminated_symbols[order - 1]) & ~run_start_mask(symbols[order])
    )
    match_ends = np.arange(len(symbols))
    match_ends[order[irreducible_rows]] += _common_prefix_lengths(
        terminated_symbols, order[irreducible_rows - 1], order[irreducible_rows]
    )
    return order, np.maximum.accumulate(match_ends)[order] - order


def lcp_intervals(lcp: np.ndarray, min_depth: int = 1) -> LcpIntervals:
    """Return the LCP intervals with a depth of at least ``min_depth``, in post-order (children before parents)."""
    lcp = np.append(lcp, 0)
    thresholded_lcp = np.where(lcp >= min_depth, lcp, 0)
    change_points = np.flatnonzero(run_start_mask(thresholded_lcp))
    # Periodic text produces a nested interval for every period, so store intervals as plain integers, not objects.
    intervals = array("i")
    low_stack = array("i", [0])
    depth_stack = array("i", [0])
    for row, depth in zip(change_points.data, thresholded_lcp[change_points].data):
        low = row - 1
        while depth_stack[-1] > depth:
            low = low_stack.pop()
            intervals.extend((low, row, depth_stack.pop()))
        if depth_stack[-1] < depth:
            low_stack.append(low)
            depth_stack.append(depth)
    low, high, depth = np.frombuffer(intervals, np.intc).reshape(-1, 3).T
    return LcpIntervals(low, high, depth, np.maximum(lcp[low], lcp[high]))


def _common_prefix_lengths(
    terminated_symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each suffix pair, comparing the pairs that still match in progressively larger windows."""
    lengths, active_pairs, width = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active_pairs):
        width = min(2 * width, _SYMBOLS_PER_BATCH // len(active_pairs) + 1)
        offsets = lengths[active_pairs, None] + np.arange(width)
        left, right = (
            terminated_symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        prefix_matches = np.logical_and.accumulate(left == right, axis=1)
        lengths[active_pairs] += prefix_matches.sum(axis=1)
        active_pairs = active_pairs[prefix_matches[:, -1]]
    return lengths
