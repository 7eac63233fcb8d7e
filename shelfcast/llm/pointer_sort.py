"""Multikey quicksort (Bentley and Sedgewick, 1997) over pointers to words in a buffer, without copying the words.

A *slice* is a contiguous range of pointers whose words share a prefix of ``depth`` bytes. Each slice is three-way
partitioned on the next eight bytes, and only the partition equal to the pivot advances to the following eight.
Partitioning is vectorized across all active slices.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.ranges import members, lengths_to_offsets, row_sums
from shelfcast.llm.texts import Words

KEY_BYTES = 8
# Words rarely share a prefix of this many bytes; those that do are compared in full instead of one key at a time.
MAX_DEPTH = 64

_LEADING_BYTE_MASKS = np.array(
    [2**64 - 256 ** (KEY_BYTES - count) for count in range(KEY_BYTES + 1)], np.uint64
)


class SortedWords(NamedTuple):
    """Word indices in bytewise sort ``order``, with ``opens`` marking the start of each run of equal words."""

    order: np.ndarray
    opens: np.ndarray


class _Slices(NamedTuple):
    """Slices with concatenated ``pointers`` and ``keys``. ``first`` is each slice's start in the sorted output."""

    pointers: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def part(self, mask: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> _Slices:
        """Select the pointers in ``mask``, preserving order. ``sizes`` is the number selected from each slice."""
        indices = np.flatnonzero(mask)
        non_empty = np.flatnonzero(sizes)
        return _Slices(
            self.pointers[indices],
            self.keys[indices],
            starts[non_empty],
            sizes[non_empty],
            self.depth[non_empty],
        )


def sort_words(words: Words) -> SortedWords:
    """Sort words bytewise. The sort is stable, and words must not contain null bytes."""
    n_words = len(words)
    rng = np.random.default_rng(0)
    result = SortedWords(np.empty(n_words, np.int64), np.zeros(n_words, bool))
    padded = np.concatenate([words.data, np.zeros(KEY_BYTES, np.uint8)])
    key_view = np.ndarray(len(words.data) + 1, ">u8", padded, strides=1)

    def read_keys(pointers: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        positions = words.starts[pointers] + depth
        return (
            key_view[positions]
            & _LEADING_BYTE_MASKS[
                np.minimum(words.stops[pointers] - positions, KEY_BYTES)
            ]
        )

    all_pointers = np.arange(n_words, dtype=np.int32)
    slices = _Slices(
        all_pointers, read_keys(all_pointers, 0), *np.array([[0], [n_words], [0]])
    )
    while len(slices.pointers):
        lower, equal, higher = _partition_slices(slices, rng)
        result.order[members(equal.first, equal.first + equal.size)] = equal.pointers
        result.opens[equal.first] = True
        # A key whose last byte is zero extends past the end of its word.
        tied = (equal.size > 1) & (
            equal.keys[lengths_to_offsets(equal.size)[:-1]] & 0xFF > 0
        )
        can_advance = tied & (equal.depth < MAX_DEPTH)
        for start, size in zip(
            equal.first[tied & ~can_advance], equal.size[tied & ~can_advance]
        ):
            _sort_by_full_word(words, result, slice(start, start + size))
        advanced = equal.part(
            np.repeat(can_advance, equal.size), equal.first, equal.size * can_advance
        )
        next_depth = advanced.depth + KEY_BYTES
        advanced = advanced._replace(
            keys=read_keys(advanced.pointers, np.repeat(next_depth, advanced.size)),
            depth=next_depth,
        )
        slices = _Slices(*map(np.concatenate, zip(lower, advanced, higher)))
    return result


def _partition_slices(
    slices: _Slices, rng: np.random.Generator
) -> tuple[_Slices, _Slices, _Slices]:
    """Partition each slice into keys less than, equal to and greater than a median-of-three pivot."""
    offsets = lengths_to_offsets(slices.size)
    keys = slices.keys
    starts = slices.first
    sizes = slices.size
    key_a, key_b, key_c = keys[
        offsets[:-1] + (rng.random((3, 1)) * sizes).astype(np.int64)
    ]
    pivot = np.repeat(
        np.maximum(
            np.minimum(key_a, key_b), np.minimum(np.maximum(key_a, key_b), key_c)
        ),
        sizes,
    )
    below, above = keys < pivot, keys > pivot
    n_below = row_sums(below, offsets)
    n_above = row_sums(above, offsets)
    return (
        slices.part(below, starts, n_below),
        slices.part(below == above, starts + n_below, sizes - n_below - n_above),
        slices.part(above, starts + sizes - n_above, n_above),
    )


def _sort_by_full_word(words: Words, result: SortedWords, span: slice) -> None:
    keyed_pointers = [
        (words.data[words.starts[ptr] : words.stops[ptr]].tobytes(), ptr)
        for ptr in result.order[span]
    ]
    sorted_words, result.order[span] = zip(*sorted(keyed_pointers))
    result.opens[span] = [
        word != prev for word, prev in zip(sorted_words, (None, *sorted_words))
    ]
