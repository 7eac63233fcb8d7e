"""Test byte and passage deduplication against brute-force sliding-window references."""

import os
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.byte_dedup import bounded_lcp, burrows_wheeler, remove_repeated_bytes
from shelfcast.llm.excerpts import RepeatSearch, byte_symbols
from shelfcast.llm.passage_dedup import NO_NODE, Subtrees, remove_repeated_passages
from shelfcast.llm.texts import Texts
from tests.llm.corpora import (
    row_multiset,
    create_df,
    edge_case_texts,
    random_text,
    make_overlapping_docs,
    split_words,
)


def expected_kept_bytes(rows, length):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept[doc_id] = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        ), (b"\0" + removed).count(b"\0\1")
    return kept


def expected_kept_words(rows, length):
    first_doc_ids, kept = {}, {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - length + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + length]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + length))
        kept[doc_id] = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
    return kept


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes), st.integers(1, 30)
)
def test_bounded_lcp_returns_common_prefix_lengths_up_to_threshold(data, threshold):
    order, bwt = burrows_wheeler(np.frombuffer(data, np.uint8), threshold)
    prefixes = [data[start : start + threshold] for start in order]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert bounded_lcp(bwt, threshold).tolist() == [0, *expected_lcp]


def test_subtree_branches_where_suffixes_diverge():
    paths = np.array([[1, 2, 3], [1, 2, 4], [1, 5, -1], [1, 5, -1], [1, 2, 3]])
    trees = Subtrees.build(np.array([7, 7, 7, 7, 8]), paths)
    nodes = {
        (depth, frozenset(trees.leaves[low:high]))
        for low, high, depth, _ in zip(*trees.nodes)
    }
    assert nodes == {
        (1, frozenset({0, 1, 2, 3})),
        (2, frozenset({0, 1})),
        (2, frozenset({2, 3})),
    }
    assert set(trees.node_at(3)) == {NO_NODE}


@pytest.mark.parametrize(
    "length, limits", [(100, {}), (20, {"max_group": 8, "block_bytes": 2000}), (1, {})]
)
def test_byte_dedup_matches_brute_force(spark, length, limits):
    rows = make_overlapping_docs(length) + edge_case_texts()
    result = remove_repeated_bytes(create_df(spark, rows), length, **limits).collect()
    assert {
        row.doc_id: (row.kept, len(row.removed)) for row in result
    } == expected_kept_bytes(rows, length)
    for row in result:
        assert (
            row.n_bytes - len(row.kept)
            == row.n_removed
            == sum(stop - start for start, stop in row.removed)
        )


@pytest.mark.parametrize(
    "length, limits", [(12, {}), (6, {"max_group": 8, "block_bytes": 2000}), (1, {})]
)
def test_passage_dedup_matches_brute_force(spark, length, limits):
    rows = make_overlapping_docs(length) + edge_case_texts() + [(2000, "la\t" * 30)]
    result = remove_repeated_passages(
        create_df(spark, rows), length, **limits
    ).collect()
    assert {row.doc_id: row.kept_text for row in result} == expected_kept_words(
        rows, length
    )
    for row in result:
        assert row.n_words - len(split_words(row.kept_text)) == row.n_removed
        assert row.n_removed == sum(stop - start for start, stop in row.removed)


def test_hot_key_is_split_into_groups_within_size_limit(spark, monkeypatch):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 15)} {random_text(-1, 11)} {random_text(-doc_id - 2, 15)}",
        )
        for doc_id in range(2, 120)
    ]
    bounded_groups = RepeatSearch._bounded_groups
    max_group_sizes = []

    def record_group_sizes(search, excerpts):
        groups = bounded_groups(search, excerpts)
        max_group_sizes.extend(
            df.groupBy("key").count().agg(F.max("count")).first()[0]
            for df in (excerpts, groups)
        )
        return groups

    monkeypatch.setattr(RepeatSearch, "_bounded_groups", record_group_sizes)
    result = remove_repeated_passages(
        create_df(spark, rows), 12, max_group=20
    ).collect()
    assert {row.doc_id: row.kept_text for row in result} == expected_kept_words(
        rows, 12
    )
    assert max_group_sizes[0] > 100 and max_group_sizes[1] <= 20


def test_finds_duplicate_at_end_of_long_text(spark):
    suffix = random_text(1, 60)
    docs = create_df(spark, [(1, f"{random_text(2, 300_000)} {suffix}"), (2, suffix)])
    assert row_multiset(
        remove_repeated_passages(docs), "doc_id", "n_removed"
    ) == Counter([(1, 0), (2, 60)])
    assert row_multiset(remove_repeated_bytes(docs), "doc_id", "n_removed") == Counter(
        [(1, 0), (2, len(suffix.encode()))]
    )


def test_scales_to_megabytes_of_one_repeated_word(spark):
    docs = create_df(
        spark, [(1, "ha " * 1_000_000), (2, "ha " * 50), (3, "z" * 2_000_000)]
    )
    assert row_multiset(remove_repeated_bytes(docs), "doc_id", "kept") == Counter(
        [(1, b"ha "), (2, b""), (3, b"z")]
    )
    assert row_multiset(
        remove_repeated_passages(docs), "doc_id", "n_removed"
    ) == Counter([(1, 0), (2, 50), (3, 0)])


def test_winnowing_one_repeated_byte_has_bounded_peak_memory():
    texts = Texts.of(pa.array(["z" * 300_000]))
    search = RepeatSearch(
        byte_symbols, None, window=100, prefix=33, max_group=8, block_bytes=16_000
    )
    search._keys(texts)
    tracemalloc.start()
    try:
        keys, (originals, n_windows) = search._keys(texts), search._originals(
            byte_symbols(texts), search.prefix
        )
        assert tracemalloc.get_traced_memory()[1] < 3 * len(texts.data)
    finally:
        tracemalloc.stop()
    assert set(keys) == set(originals.key) and n_windows.sum() == len(texts.data) - 99


@pytest.mark.parametrize(
    "remove, size", [(remove_repeated_bytes, 239), (remove_repeated_passages, 60)]
)
def test_keeps_text_in_one_duplicate_row_and_orders_null_ids_last(spark, remove, size):
    text = " ".join(map(str, range(100, 160)))
    docs = create_df(
        spark, [(None, text), (4, text), (4, text), (4, "other"), (None, None)]
    )
    assert row_multiset(remove(docs), "doc_id", "n_removed") == Counter(
        [(None, size), (4, 0), (4, size), (4, 0), (None, 0)]
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_df(spark, [])).collect() == []


def test_jobs_report_digests_of_deduplicated_text(spark, small_chain, small_corpus):
    assert row_multiset(
        jobs.suffix_array_dedup(spark, small_chain), "doc_id", "kept_sha256", "n_spans"
    ) == Counter(
        (doc_id, sha256(kept).hexdigest(), n_spans)
        for doc_id, (kept, n_spans) in expected_kept_bytes(small_corpus, 100).items()
    )
    assert row_multiset(
        jobs.substring_dedup(spark, small_chain), "doc_id", "kept_sha256"
    ) == Counter(
        (doc_id, sha256(kept.encode()).hexdigest())
        for doc_id, kept in expected_kept_words(small_corpus, 50).items()
    )
