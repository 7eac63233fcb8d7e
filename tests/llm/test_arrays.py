"""Test the array helpers against pure Python reference implementations."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.hashing import gram_hashes, minimizers
from shelfcast.llm.ranges import coverage_mask, lengths_to_offsets, row_sums
from shelfcast.llm.suffixes import suffix_array
from shelfcast.llm.texts import Texts
from tests.llm.corpora import ascii_lower, split_words

BATCHES = st.lists(st.none() | st.text("aB é\n\0É", max_size=12), max_size=5)
no_deadline = settings(deadline=None)


@no_deadline
@given(BATCHES)
def test_words_do_not_cross_text_boundaries(batch):
    words = Texts.of(pa.array(["cut off", *batch], pa.string())[1:]).lower().words()
    assert words.joined().to_arrow().to_pylist() == [
        " ".join(split_words(ascii_lower(text))).encode() for text in batch
    ]


def test_word_hashes_are_consistent_and_distinct_across_lengths():
    words = [
        "x" * length + suffix for length in range(80) for suffix in ("a", "b", "a\0")
    ]
    hashes = (
        Texts.of(pa.array([" ".join(words), "\t".join(words)]))
        .words()
        .hashes()
        .reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(words)


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 5)), max_size=6))
def test_coverage_mask_matches_union_of_ranges(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    covered_indices = {
        i for start, length in ranges for i in range(start, start + length)
    }
    assert coverage_mask(starts, starts + lengths, 20).tolist() == [
        i in covered_indices for i in range(20)
    ]


def test_empty_row_sums_to_zero():
    assert row_sums(
        np.array([1, 2, 3]), lengths_to_offsets([0, 2, 0, 1, 0])
    ).tolist() == [0, 3, 0, 3, 0]


def test_minimizers_list_each_window_once_with_min_hash_gram():
    symbols = np.random.default_rng(1).integers(0, 3, 40_000, np.uint8)
    offsets = np.array([0, 5, 5, 14_990, 40_000])
    hashes = gram_hashes(symbols, 9)
    result = minimizers(symbols, offsets, 9, 30)
    actual = [
        (i, anchor)
        for start, stop, anchor, _ in zip(*result)
        for i in range(start, stop - 29)
    ]
    window_starts = [*range(5, 14_990 - 29), *range(14_990, 40_000 - 29)]
    assert actual == [(i, i + hashes[i : i + 22].argmin()) for i in window_starts]


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_and_lcp_match_reference(symbols):
    order, lcp = suffix_array(np.array(symbols, np.int64))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
