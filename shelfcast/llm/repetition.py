"""Quality filters for repetitive text, measured with a word-level suffix array of each document.

Each longest-common-prefix (LCP) interval is a right-maximal repeat. The repeat is maximal if its suffixes are not
all preceded by the same word. The rules limit the fraction of a document covered by maximal repeats and the length
of the longest repeat.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ranges import (
    coverage_mask,
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    row_sums,
    runs,
)
from shelfcast.llm.suffixes import lcp_intervals, suffix_array
from shelfcast.llm.tables import select_id_and_text
from shelfcast.llm.tasks import Columns, map_chunks, repartition_if_small
from shelfcast.llm.texts import (
    NOT_NEWLINE,
    SPANS_TYPE,
    Texts,
    Words,
    byte_class,
    span_lists,
)

_SYMBOLS = byte_class(b"#*$%&|<>")
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"repeat_chars long, n_repeats long, longest_repeat long, repeated {SPANS_TYPE}"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet to pass the repetition filter.

    Attributes:
        min_repeat: Minimum length of a repeat, in words.
        min_words: Minimum number of words in a document (base rule).
        max_word_pct: Maximum percentage of words covered by repeats (base rule).
        max_char_pct: Maximum percentage of word characters covered by repeats.
        max_repeat: Maximum length of a single repeat, in words.
    """

    min_repeat: int = 5
    min_words: int = 10
    max_word_pct: int = 20
    max_char_pct: int = 15
    max_repeat: int = 200


class Repeats(NamedTuple):
    """The ``text`` index and ``length`` of each maximal repeat, with ``covers`` marking the words inside any repeat."""

    text: np.ndarray
    length: np.ndarray
    covers: np.ndarray


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and flag the documents that satisfy the rules, in a single pass.

    Words are split on ASCII whitespace. Null or empty text has zero for every metric and fails the base rules. Each
    row is evaluated independently on its full text, regardless of its id or any duplicates. Thresholds are inclusive.
    Other columns are neither read nor returned. Empty input produces an empty result. A task holds one long text in
    memory at a time, using up to about 170 bytes per word.

    Returns:
        One row per input row with ``doc_id``; ``n_words``; ``word_chars`` (code points in those words); ``n_symbols``
        (occurrences of ``#*$%&|<>``); ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``repeated``
        (the union of the repeats as word ranges) with its ``n_repeat_words`` and ``repeat_chars``; ``n_repeats``;
        ``longest_repeat`` in words; and the ``base_failed`` and ``kept`` flags.
    """
    metrics_df = map_chunks(
        repartition_if_small(select_id_and_text(docs)),
        partial(_compute_metrics, rules.min_repeat),
        _METRICS_SCHEMA,
    )
    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_word_pct * F.col("n_words")
    )
    within_char_limit = 100 * F.col("repeat_chars") <= rules.max_char_pct * F.col(
        "word_chars"
    )
    passes_rules = (
        ~base_failed & within_char_limit & (F.col("longest_repeat") <= rules.max_repeat)
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def maximal_repeats(codes: np.ndarray, offsets: np.ndarray, min_length: int) -> Repeats:
    """Find the maximal repeats of at least ``min_length`` words within each text in a batch of word codes."""
    text_indices, lengths, starts, max_lengths = _find_repeat_occurrences(
        codes, offsets, min_length
    )
    return Repeats(
        text_indices, lengths, coverage_mask(starts, starts + max_lengths, len(codes))
    )


def _find_repeat_occurrences(
    codes: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return each maximal repeat's text index and length, then all start positions and the longest length at each."""
    # Give each text a disjoint alphabet so that one suffix array covers the batch without matches crossing texts.
    symbols = row_indices(offsets) * len(codes) + codes
    order, lcp = suffix_array(symbols)
    low, high, depth, _ = lcp_intervals(lcp, min_length)
    prev_word_changes = lengths_to_offsets(
        run_start_mask(np.append(symbols, -1)[order - 1])
    )
    is_maximal = prev_word_changes[high] > prev_word_changes[low + 1]
    # A suffix can belong to several nested intervals; the deepest one gives the longest repeat.
    ranks = np.flatnonzero(coverage_mask(low[is_maximal], high[is_maximal], len(codes)))
    max_lengths = np.maximum(lcp[ranks], np.append(lcp, 0)[ranks + 1])
    return (
        row_indices(offsets, order[low[is_maximal]]),
        depth[is_maximal],
        order[ranks],
        max_lengths,
    )


def _compute_metrics(min_repeat: int, docs: pa.RecordBatch) -> Columns:
    texts = Texts.of(docs["text"])
    words = texts.words()
    word_lengths, codes = _word_lengths_and_codes(words.to_arrow())
    repeats = maximal_repeats(codes, words.offsets, min_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, repeats.text, repeats.length)
    return {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(word_lengths, words.offsets),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(texts.within(_SYMBOLS)), texts.offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": row_sums(repeats.covers, words.offsets),
        "repeat_chars": row_sums(word_lengths * repeats.covers, words.offsets),
        "n_repeats": np.bincount(repeats.text, minlength=len(texts)),
        "longest_repeat": longest_repeat,
        "repeated": span_lists(*runs(repeats.covers, words.offsets), words.offsets),
    }


def _word_lengths_and_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.utf8_length(words.view(pa.large_string())).to_numpy(),
        words.dictionary_encode().indices.to_numpy(),
    )


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(NOT_NEWLINE)
    lines = lines.only(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.stops)
    )
    sorted_keys = np.sort(row_indices(lines.offsets) * len(lines) + lines.codes())
    return row_sums(~run_start_mask(sorted_keys), lines.offsets)
