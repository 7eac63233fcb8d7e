"""Test deduplication of content-defined line chunks against a pure Python reference."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm import jobs, line_dedup
from shelfcast.llm.line_dedup import remove_repeated_chunks, deduplicate_chunks
from tests.llm.corpora import (
    row_multiset,
    create_df,
    edge_case_texts,
    random_text,
    split_words,
)

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def split_into_chunks(text):
    lines = text.split("\n")
    hashes = [0, *(xxh64_intdigest(line, 42) for line in lines)]
    is_even = [
        None,
        *(
            (curr_hash ^ prev_hash >> 63) % 2 == 0
            for prev_hash, curr_hash in pairwise(hashes)
        ),
    ]
    boundaries = [
        index
        for index in range(2, len(lines) - 1)
        if is_even[index] and not is_even[index - 1]
    ]
    return [
        tuple(lines[start:stop])
        for start, stop in pairwise([0, *boundaries, len(lines)])
    ]


def expected_kept_lines(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        kept[doc_id] = []
        for chunk in split_into_chunks(text):
            if chunk not in seen or sum(bool(split_words(line)) for line in chunk) < 2:
                kept[doc_id] += chunk
            seen.add(chunk)
    return kept


def page(seed, n_lines):
    return [random_text(f"{seed} {index}", 4) for index in range(n_lines)]


def test_removes_duplicate_chunks_and_keeps_first_occurrence(spark):
    rng = random.Random(1)
    passages = [page(seed, seed) for seed in range(12)] + [["", " ", ""]]
    rows = [
        (doc_id, "\n".join(sum(rng.choices(passages, k=4), [])))
        for doc_id in rng.sample(range(99), 30)
    ]
    rows += edge_case_texts()[1:] + [(100, "\n".join(page("long", 40_000) * 2))]
    result = remove_repeated_chunks(create_df(spark, rows)).collect()
    expected = expected_kept_lines(rows)
    assert {row.doc_id: row.text for row in result} == {
        doc_id: "\n".join(lines) for doc_id, lines in expected.items()
    }
    assert all(
        row.n_lines - row.n_removed_lines == len(expected[row.doc_id]) for row in result
    )


def test_finds_shared_passage_at_any_line_offset(spark):
    rows = [
        (
            offset,
            "\n".join(page(offset, offset) + page("shared", 80) + page(-offset, 3)),
        )
        for offset in range(1, 9)
    ]
    first_row, *later_rows = (
        remove_repeated_chunks(create_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert first_row.n_removed_lines == 0 and all(
        65 <= row.n_removed_lines <= 80 for row in later_rows
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup.F, "xxhash64", lambda value: F.length(value).cast("long") * 0
    )
    result = remove_repeated_chunks(
        create_df(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    )
    assert row_multiset(result, "doc_id", "text") == Counter(
        [(1, "a\nb"), (2, "a\nB"), (3, "")]
    )


def test_handles_nulls_and_duplicate_rows(spark):
    docs = create_df(
        spark,
        [
            (None, "a\nb"),
            (5, "a\nb"),
            (5, "a\nb"),
            (5, "c\nd"),
            (6, None),
            (7, ""),
            (8, ""),
        ],
    )
    unchanged_rows = [
        (5, "a\nb"),
        (5, "a\nb"),
        (5, "c\nd"),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    assert row_multiset(remove_repeated_chunks(docs), "doc_id", "text") == Counter(
        [(None, ""), *unchanged_rows]
    )
    deduplicated_df = deduplicate_chunks(docs)
    assert deduplicated_df.columns == docs.columns and row_multiset(
        deduplicated_df, "doc_id", "text"
    ) == Counter(unchanged_rows)
    assert remove_repeated_chunks(create_df(spark, [])).collect() == []


def test_job_runs_without_python_udfs(spark, small_chain, small_corpus):
    result = jobs.line_chunk_dedup(spark, small_chain)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    kept_line_counts = row_multiset(
        result, "doc_id", F.col("n_lines") - F.col("n_removed_lines")
    )
    assert kept_line_counts == Counter(
        (doc_id, len(lines))
        for doc_id, lines in expected_kept_lines(small_corpus).items()
    )
