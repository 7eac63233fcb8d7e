"""64-bit fingerprints of words and k-grams, and minimizer selection over sliding windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from shelfcast.llm.ranges import run_start_mask, window_start_mask

# Odd multipliers of the SplitMix64 generator.
_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64
_POSITION_MASK = np.uint64(2**24 - 1)
# Process windows in chunks so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 15_000


class Minimizers(NamedTuple):
    """Spans from ``start`` to ``stop`` whose windows share a minimizer: the k-gram at ``anchor`` with hash ``key``."""

    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def only(self, indexer: np.ndarray) -> Minimizers:
        """Select entries by boolean mask or index array."""
        return Minimizers(*(column[indexer] for column in self))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on the argument order."""
    mixed = left * _COMBINE_MULTIPLIER
    mixed ^= mixed >> 31
    mixed += right
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data``."""
    lengths = stops - starts
    uint64_view = _sliding_uint64(data)
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh64_intdigest(data[starts[span] : stops[span]])
    return hashes


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every k-gram of ``length`` symbols. The symbols may be bytes or hashes."""
    if symbols.dtype == np.uint8 and length > 8:
        hashes = _sliding_uint64(symbols)[:-8].copy()
        width = 8
    else:
        hashes, width = symbols.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes


def minimizers(
    symbols: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> Minimizers:
    """Winnow rows of symbols: select the k-gram with the minimum hash in each window of ``window`` symbols.

    Ties go to the leftmost k-gram. Selection depends only on the window's content, so identical windows select
    the same k-gram at the same relative offset, wherever they occur.
    """
    is_valid_start = window_start_mask(offsets, window)
    n_windows = max(len(symbols) - window + 1, 0)
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, n_windows, _CHUNK_SIZE):
        hashes = gram_hashes(symbols[start : start + _CHUNK_SIZE + window - 1], gram)
        min_indices = _sliding_argmin(hashes, window - gram + 1)
        anchors = np.where(
            is_valid_start[start : start + len(min_indices)], min_indices + start, -1
        )
        run_starts = np.flatnonzero(run_start_mask(anchors))
        chunk_results.append(
            (run_starts + start, anchors[run_starts], hashes[min_indices[run_starts]])
        )
    span_start, anchor, key = map(np.concatenate, zip(*chunk_results))
    run_starts = run_start_mask(anchor)
    span_start = span_start[run_starts]
    anchor = anchor[run_starts]
    key = key[run_starts]
    span_stop = np.append(span_start, n_windows)[1:] + window - 1
    is_valid = anchor >= 0
    # Minimum hashes are skewed toward small values, so rehash to spread them over the full 64-bit range.
    return Minimizers(
        span_start[is_valid],
        span_stop[is_valid],
        anchor[is_valid],
        combine_hashes(key[is_valid], np.uint64(gram)),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return (packed & _POSITION_MASK).view(np.int64)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)
