"""Tests for the repetition rules against brute-force n-gram counting."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs, repetition
from shelfcast.llm.repetition import (
    RepetitionRules,
    evaluate_repetition,
    maximal_repeats,
)
from tests.llm.corpora import (
    row_multiset,
    create_df,
    edge_case_texts,
    random_text,
    make_overlapping_docs,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=25), st.integers(1, 4))
def test_maximal_repeats_cannot_be_extended_in_either_direction(codes, min_length):
    contexts = defaultdict(list)
    padded = ["start", *codes, "end"]
    for start in range(len(codes)):
        for stop in range(start + min_length, len(codes) + 1):
            contexts[tuple(codes[start:stop])].append((padded[start], padded[stop + 1]))
    expected_lengths = [
        len(words)
        for words, neighbors in contexts.items()
        if all(len(set(side)) > 1 for side in zip(*neighbors))
    ]
    repeats = maximal_repeats(
        np.array(codes * 2, np.int64), np.array([0, 1, 2]) * len(codes), min_length
    )
    assert sorted(zip(repeats.text, repeats.length)) == sorted(
        (text_index, length) for text_index in (0, 1) for length in expected_lengths
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rows = (
        make_overlapping_docs(1)
        + edge_case_texts() * 2
        + [(None, "a #b*\n \n \na #b*\r\na #b*"), (7, random_text(1, 100_000) * 2)]
    )
    assert row_multiset(
        evaluate_repetition(create_df(spark, rows)), *BASE_COLUMNS
    ) == Counter(expected_base_metrics(*row) for row in rows)
    assert evaluate_repetition(create_df(spark, [])).collect() == []


def test_memory_per_word_is_bounded_on_periodic_text():
    n_words = 2**17
    batch = pa.record_batch({"doc_id": [1], "text": ["again " * n_words]})
    tracemalloc.start()
    longest_repeat = repetition._compute_metrics(5, batch)["longest_repeat"]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert longest_repeat.tolist() == [n_words - 1] and peak_bytes < 170 * n_words


def test_rules_pass_at_threshold_and_fail_above_it(spark):
    def make_text(repeated_phrase, n_filler_words):
        return " ".join(
            [
                repeated_phrase,
                *(f"{number:03}" for number in range(n_filler_words)),
                repeated_phrase,
            ]
        )

    texts = [
        make_text("a b c d e", 40),
        make_text("a b c d e", 39),
        make_text("aa bb cc dd e", 34) + " " + " ".join("fghijk"),
        make_text("aaa bbb cc dd e", 40),
        make_text("a b c d e f", 100),
        make_text("a b c d e f g", 100),
    ]
    result = evaluate_repetition(
        create_df(spark, list(enumerate(texts))), RepetitionRules(max_repeat=6)
    ).orderBy("doc_id")
    flags = [(row.base_failed, row.kept) for row in result.collect()]
    assert flags == [
        (False, True),
        (True, False),
        (False, True),
        (False, False),
        (False, True),
        (False, False),
    ]
    assert list(map(tuple, result.first().repeated)) == [(0, 5), (45, 50)]


def test_job_computes_metrics_for_every_document(spark, small_chain, small_corpus):
    expected = Counter(expected_base_metrics(*row) for row in small_corpus)
    assert (
        row_multiset(jobs.repetition_quality(spark, small_chain), *BASE_COLUMNS)
        == expected
    )
