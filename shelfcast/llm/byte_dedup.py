"""Exact substring deduplication at the byte level, using the Burrows-Wheeler transform (BWT).

``excerpts`` shuffles all occurrences of a substring to the same shard. Within each shard, the longest common prefix
(LCP) array is derived from the BWT by breadth-first backward extension (Beller, Gog, Ohlebusch and
Schnattinger, 2013). LCP values are found in increasing order, so the search stops at the minimum length: adjacent
suffixes that are not yet separated by then share a prefix of that length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.blocks import BLOCK_BYTES
from shelfcast.llm.excerpts import RepeatSearch, Shard, WindowMatches, byte_symbols
from shelfcast.llm.ranges import (
    coverage_mask,
    run_start_mask,
    members,
    lengths_to_offsets,
    row_sums,
    runs,
    window_start_mask,
)
from shelfcast.llm.suffixes import iter_refinements
from shelfcast.llm.tasks import Columns
from shelfcast.llm.texts import SPANS_TYPE, Texts, span_lists

# A symbol (a byte or the end sentinel) takes nine bits, so seven fit in the initial sort key.
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    *,
    max_group: int = 8192,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings never span documents, may overlap, and are
    matched against the original input. Null texts are treated as empty, and empty input returns no rows.
    Null ids sort last. Rows with the same id are ordered by text hash, and among duplicate rows one is treated
    as the first. Texts are searched in full regardless of length, so the longest must fit in one task's memory, with
    up to about 15 bytes of working arrays per input byte. Other columns are neither read nor returned.

    Args:
        max_group: Maximum number of excerpts per prefix in a shard. Bounds memory and does not affect the result.
        block_bytes: Bytes of text that a task processes at a time. Does not affect the result.

    Returns:
        Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the maximal byte ranges) and ``kept``.
        ``kept`` is binary because a range may start or end mid-character.
    """
    search = RepeatSearch(
        byte_symbols,
        first_occurrences,
        min_length,
        max(min_length // 3, 1),
        max_group,
        block_bytes,
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return search.rewrite(docs, partial(_remove_duplicate_spans, min_length), schema)


def first_occurrences(shard: Shard, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Flag the first start position of each distinct substring of ``length`` bytes in a shard's excerpts."""
    data = shard.texts.data
    offsets = shard.texts.offsets
    suffix_array, bwt = burrows_wheeler(data, length)
    group_starts = np.flatnonzero(bounded_lcp(bwt, length) < length)
    # Substrings that run past the end of their excerpt are invalid, so map them to the sentinel position.
    is_valid_start = np.append(window_start_mask(offsets, length), False)
    is_first = np.zeros(len(suffix_array), bool)
    is_first[
        np.minimum.reduceat(
            np.where(is_valid_start[suffix_array], suffix_array, len(data)),
            group_starts,
        )
    ] = True
    return is_first[:-1], offsets


def burrows_wheeler(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and BWT (the symbol before each suffix) of ``data`` plus an end sentinel.

    Suffixes are sorted by at least their first ``depth`` bytes, which is sufficient for a backward search for
    substrings up to that length.
    """
    size = len(data) + 1
    symbols = np.concatenate(
        [data.astype(np.uint16) + 1, np.zeros(_SYMBOLS_PER_KEY, np.uint16)]
    )
    sort_keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        sort_keys <<= _SYMBOL_BITS
        sort_keys |= symbols[offset : offset + size]
    for prefix_length, suffix_array, _ in iter_refinements(sort_keys, _SYMBOLS_PER_KEY):
        if prefix_length >= depth:
            break
    return suffix_array, symbols[suffix_array - 1]


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length between each sorted suffix and its predecessor, capped at ``max_lcp``.

    At step ``n``, each interval covers the rows that share a prefix of ``n`` symbols. Prepending each symbol in the
    interval's BWT slice to that prefix yields the intervals of the next step. An interval that ends at an unvisited
    boundary sets the LCP there to ``n`` and is extended further; the rest add no information and are pruned.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_run_start = run_start_mask(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(is_run_start, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(
        np.roll(is_run_start, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for prefix_length in range(max_lcp):
        rows, widths = members(low, high), high - low
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(low, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(high, widths))
        # The new intervals are disjoint, so their sorted starts and sorted ends pair up.
        low = np.sort(lf_mapping[first_rows])
        high = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[high] == max_lcp)
        if not len(unvisited):
            break
        low, high = low[unvisited], high[unvisited]
        lcp[high] = prefix_length
    return lcp[:size]


def _remove_duplicate_spans(
    length: int, docs: pa.Table, verdicts: WindowMatches
) -> Columns:
    texts = Texts.of(docs["text"])
    starts, stops = runs(verdicts.later(len(texts.data)), texts.offsets)
    is_removed = coverage_mask(starts, stops + length - 1, len(texts.data))
    starts, stops = runs(is_removed, texts.offsets)
    n_bytes = np.diff(texts.offsets)
    n_removed = row_sums(stops - starts, np.searchsorted(starts, texts.offsets))
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": span_lists(starts, stops, texts.offsets),
        "kept": Texts(
            texts.data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
        ).to_arrow(),
    }
