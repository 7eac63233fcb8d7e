"""Deduplicate passages across documents using prefix-partitioned, word-level suffix trees.

``excerpts`` partitions the corpus's anchor suffixes by prefix, extending the prefixes until each group fits in
memory. A group's suffixes form one subtree of the corpus's sparse suffix tree. Each internal node is a right-maximal
repeat; a second tree, built from the reversed words before each anchor, extends it to the left. Suffixes with a
common ancestor in both trees share a repeat whose length is the sum of the two node depths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.blocks import BLOCK_BYTES
from shelfcast.llm.excerpts import RepeatSearch, Shard, WindowMatches, word_symbols
from shelfcast.llm.hashing import combine_hashes, gram_hashes
from shelfcast.llm.ranges import (
    coverage_mask,
    members,
    row_indices,
    row_sums,
    runs,
    window_start_mask,
)
from shelfcast.llm.suffixes import LcpIntervals, lcp_intervals
from shelfcast.llm.tasks import Columns
from shelfcast.llm.texts import SPANS_TYPE, Texts, Words, span_lists

NO_NODE = -1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    *,
    max_group: int = 32_768,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and the first document containing a passage keeps all its occurrences. Null text has no words, and empty
    input produces an empty result. Null ids sort last, rows with the same id are ordered by text hash, and one row
    in each set of duplicates counts as the first. Each text is searched in full, so the longest must fit in one task's
    memory, with about 20 bytes of working arrays per byte of prose, and up to 40 for one-letter words.
    Other columns are neither read nor returned.

    Args:
        max_group: Maximum number of suffixes per subtree. Bounds memory use without affecting the result.
        block_bytes: Bytes of text that a task processes at a time. Does not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal ranges of removed
        words) and ``kept_text`` (the remaining words, joined with single spaces).
    """
    search = RepeatSearch(
        word_symbols,
        first_occurrences,
        min_words,
        max(min_words // 6, 1),
        max_group,
        block_bytes,
    )
    schema = f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
    return search.rewrite(docs, partial(_remove_duplicate_passages, min_words), schema)


@dataclass(frozen=True)
class Subtrees:
    """One compressed trie per group. A node's leaves are ``leaves[low:high]``, and its depth is measured in words."""

    leaves: np.ndarray
    nodes: LcpIntervals

    @classmethod
    def build(cls, groups: np.ndarray, suffixes: np.ndarray) -> Subtrees:
        """Build the trees from ``suffixes``, one row of word codes each. A negative code terminates a suffix."""
        leaves = np.lexsort((*suffixes.T[::-1], groups))
        groups = groups[leaves]
        suffixes = suffixes[leaves]
        matches_prev = np.column_stack(
            [
                groups[1:] == groups[:-1],
                (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] >= 0),
            ]
        )
        # Treat the group key as the first symbol so that each subtree gets its own root.
        low, high, depth, parent_depth = lcp_intervals(
            np.append(0, np.logical_and.accumulate(matches_prev, axis=1).sum(axis=1))
        )
        return cls(leaves, LcpIntervals(low, high, depth - 1, parent_depth - 1))

    def node_at(self, min_depth: int) -> np.ndarray:
        """Return each suffix's shallowest internal ancestor with depth at least ``min_depth``, or ``NO_NODE``."""
        node_ids = np.flatnonzero(
            (self.nodes.depth >= min_depth) & (self.nodes.outer < min_depth)
        )
        low = self.nodes.low[node_ids]
        high = self.nodes.high[node_ids]
        ancestors = np.full(len(self.leaves), NO_NODE)
        ancestors[self.leaves[members(low, high)]] = np.repeat(node_ids, high - low)
        return ancestors


def first_occurrences(shard: Shard, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mark the start of the first occurrence of each distinct ``length``-word passage in a shard's excerpts."""
    words = shard.texts.words()
    codes = words.codes()
    anchors = words.offsets[:-1] + shard.anchors
    max_lookback = shard.anchors.max()

    def build_subtrees(relative_positions: np.ndarray) -> Subtrees:
        positions = anchors[:, None] + relative_positions
        in_bounds = (positions >= words.offsets[:-1, None]) & (
            positions < words.offsets[1:, None]
        )
        return Subtrees.build(
            shard.keys, np.where(in_bounds, codes.take(positions, mode="clip"), -1)
        )

    forward_trees = build_subtrees(np.arange(length))
    backward_trees = build_subtrees(-1 - np.arange(max_lookback))
    is_first = window_start_mask(words.offsets, length)
    for lookback in range(max_lookback + 1):
        right_nodes = forward_trees.node_at(length - lookback)
        left_nodes = backward_trees.node_at(lookback)
        candidates = np.flatnonzero((right_nodes != NO_NODE) & (left_nodes != NO_NODE))
        first_indices = np.unique(
            right_nodes[candidates] * len(anchors) + left_nodes[candidates],
            return_index=True,
        )[1]
        is_first[anchors[np.delete(candidates, first_indices)] - lookback] = False
    return is_first, words.offsets


def _remove_duplicate_passages(
    length: int, docs: pa.Table, verdicts: WindowMatches
) -> Columns:
    words = Texts.of(docs["text"]).words()
    starts = _find_cross_document_repeats(words, verdicts, length)
    is_removed = coverage_mask(starts, starts + length, len(words))
    return {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": row_sums(is_removed, words.offsets),
        "removed": span_lists(*runs(is_removed, words.offsets), words.offsets),
        "kept_text": words.only(~is_removed)
        .joined()
        .to_arrow()
        .view(pa.large_string()),
    }


def _find_cross_document_repeats(
    words: Words, verdicts: WindowMatches, length: int
) -> np.ndarray:
    """Return the start positions of duplicate passages whose first occurrence is in a different document."""
    duplicate_starts = np.flatnonzero(verdicts.later(len(words)))
    first_starts = np.flatnonzero(verdicts.first(len(words)))
    passage_hashes = gram_hashes(words.hashes(), length)

    def hash_with_doc_index(starts: np.ndarray) -> np.ndarray:
        return combine_hashes(
            passage_hashes[starts], row_indices(words.offsets, starts).astype(np.uint64)
        )

    return duplicate_starts[
        ~np.isin(
            hash_with_doc_index(duplicate_starts), hash_with_doc_index(first_starts)
        )
    ]
