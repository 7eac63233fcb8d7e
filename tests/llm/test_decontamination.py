"""Test winnowing against a brute-force n-gram lookup. The benchmark items are synthetic."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from shelfcast.llm import decontamination, jobs
from shelfcast.llm.decontamination import (
    WinnowingSettings,
    find_contamination,
    drop_contaminated,
)
from shelfcast.llm.tables import read_corpus
from shelfcast.operators.joins import join_dimension
from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_df,
    edge_case_texts,
    random_text,
    make_overlapping_docs,
)

ITEMS_SCHEMA = "item_id long, text string"


def expected_contamination(rows, items, window=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), ",".join(
            sorted(map(str, matched_ids - {None}))
        ), bool(hit_positions)


def summary(df):
    return row_multiset(
        df.selectExpr(
            "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
        ),
        "*",
    )


@pytest.mark.parametrize(
    "session, winnowing",
    [
        ("spark", WinnowingSettings()),
        ("cluster_like", WinnowingSettings(7, 2)),
        ("cluster_like", WinnowingSettings(max_excerpts=0)),
    ],
)
def test_finds_all_shared_windows_with_or_without_broadcast(
    request, session, winnowing
):
    spark = request.getfixturevalue(session)
    docs = make_overlapping_docs(3, 60)
    short_items = [
        (200 + length, random_text(3, length, 30).upper().replace(" ", ", "))
        for length in (1, 2, 5, 9)
    ]
    items = (
        docs[:12]
        + short_items
        + edge_case_texts()
        + [docs[0], (None, "Nameless item"), (9, "Ending"), (10, "ending")]
    )
    rows = (
        docs[6:]
        + edge_case_texts() * 2
        + [(None, "a nameless_item!"), (5, random_text(4, 100_000, 10**6) + " ENDING")]
    )
    result_df = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA), winnowing
    )
    assert summary(result_df) == Counter(
        expected_contamination(rows, items, winnowing.window)
    )


def test_contamination_threshold_is_ten_shared_words(spark):
    words = random_text(1, 30).split()
    docs_df = create_df(
        spark,
        [
            (1, " ".join(words[7:16])),
            (1, " ".join(words[7:17])),
            (None, " ".join(words)),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(0, " ".join(words))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert row_multiset(clean_df, "doc_id", "text") == Counter(
        [(1, " ".join(words[7:16])), (3, None)]
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    def embed_phrase(phrase, seed):
        return f"{random_text(f'{seed} before', 8)} {phrase} {random_text(f'{seed} after', 8)}"

    def join_and_count(facts, dimension, key, *args, **kwargs):
        joined_df = join_dimension(facts, dimension, key, *args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts = []
    phrase = random_text("phrase", 9)
    instruction = random_text("instruction", 14)
    items = [
        (i, embed_phrase(phrase if i % 3 else instruction, f"item {i}"))
        for i in range(450)
    ]
    rows = [
        (i, embed_phrase(phrase if i % 3 else instruction, i)) for i in range(450)
    ] + items[:3]
    monkeypatch.setattr(decontamination, "join_dimension", join_and_count)
    result_df = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert summary(result_df) == Counter(expected_contamination(rows, items))
    assert max(join_row_counts) < 10 * len(rows)
    digest_predicate = "n_items = size(item_ids) AND items_sha256 = sha2(array_join(item_ids, ','), 256)"
    assert result_df.filter(digest_predicate).count() == len(rows)


def test_empty_tables(spark):
    result_df = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert summary(result_df) == Counter([(1, 2, 0, "", False)])
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_job_reports_digest_of_matched_item_ids(spark, small_chain, small_corpus):
    items = read_corpus(spark, small_chain, "benchmark").collect()
    assert row_multiset(
        jobs.benchmark_contamination(spark, small_chain), "*"
    ) == Counter(
        (
            doc_id,
            n_words,
            n_hit,
            is_contaminated + item_ids.count(","),
            sha256(item_ids.encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in expected_contamination(
            small_corpus, items
        )
    )
