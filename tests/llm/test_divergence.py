"""Test the pointer sort against ``sorted`` and the source audit against a dense reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import divergence, jobs
from shelfcast.llm.divergence import AuditSettings, audit_sources, count_terms
from shelfcast.llm.pointer_sort import sort_words
from shelfcast.llm.tables import read_corpus
from shelfcast.llm.texts import Texts
from tests.llm.corpora import ascii_lower, row_multiset, create_df, edge_case_texts

CORPUS_SCHEMA = "text string, lang string, source string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_divergence(rows, audit=AuditSettings(), weight=1):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for lang, sources in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= audit.min_documents
        ]

        def normalize(counts):
            total = sum(weight * counts[term] for term in vocab)
            return {
                term: 1 + 10**9 * (weight * counts[term] + 1) // (total + len(vocab))
                for term in vocab
            }

        overall, by_source = normalize(sum(sources.values(), Counter())), {
            name: normalize(sources[name]) for name in sources
        }
        for source, p in by_source.items():
            others = {other: q for other, q in by_source.items() if other != source}
            pair_scores = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocab)
                for other, q in others.items()
            }
            overrepresented = [
                term
                for term in vocab
                if sources[source][term] and p[term] > overall[term]
            ]
            term_scores = {
                term: (p[term] - overall[term]) ** 2 // overall[term]
                for term in overrepresented
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, audit.top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )


def make_mixed_corpus():
    """Build a skewed corpus with tied and empty sources, and languages with only rare terms or a single source."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abAÉéａ🛒", k=rng.randint(1, 4))) for _ in range(150)]
    sources = [*["big"] * 6, *"abcdefg", "", None, "ａ", "🛒"]

    def make_text():
        return "".join(
            word + rng.choice(" ,7_\n@[`{")
            for word in rng.choices(words, k=rng.randrange(40))
        )

    rows = [
        (make_text(), rng.choice(["en", "en", "fr", "", None]), rng.choice(sources))
        for _ in range(300)
    ]
    rows += [
        (text, "en", source)
        for _, text in edge_case_texts()
        for source in ("odd", "twin", "twin ")
    ]
    rows += [
        (None, "en", "silent"),
        ("once", "rare", "a"),
        ("1 2", "rare", "b"),
        *[("so so lone", "lone", "a")] * 3,
    ]
    return [*rows, (" ".join(rng.choices(words, k=30_000)), "fr", "big")]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "é", "a" * 7, "a" * 8, "b" * 70]),
            min_size=1,
            max_size=4,
        )
    )
)
def test_pointer_sort_is_stable_and_groups_equal_words(parts):
    words = ["".join(word).encode() for word in parts]
    order, run_starts = sort_words(
        Texts.of(pa.array([b" ".join(words[:3]), *words[3:]])).words()
    )
    assert order.tolist() == sorted(range(len(words)), key=words.__getitem__)
    assert [words[index] for index in order[run_starts]] == sorted(set(words))


@pytest.mark.parametrize("shard_bytes", [300, 5000, 2**22])
def test_term_counts_are_independent_of_shard_size(spark, shard_bytes):
    rows = make_mixed_corpus()
    term_counts = Counter()
    doc_freqs = Counter()
    for text, lang, source in rows:
        term_counts.update(
            (term, lang or "", source or "") for term in extract_terms(text)
        )
        doc_freqs.update(
            (term, lang or "", source or "") for term in set(extract_terms(text))
        )
    result = count_terms(create_df(spark, rows, CORPUS_SCHEMA), shard_bytes)
    assert row_multiset(result, "*") == Counter(
        (*key, term_counts[key], doc_freqs[key]) for key in term_counts
    )


@pytest.mark.parametrize(
    "session, audit",
    [("spark", AuditSettings()), ("cluster_like", AuditSettings(2, 5, 4, 16))],
)
def test_audit_matches_dense_reference_with_one_or_many_cells(request, session, audit):
    rows = make_mixed_corpus()
    result = audit_sources(
        create_df(request.getfixturevalue(session), rows, CORPUS_SCHEMA), audit
    )
    assert row_multiset(result, "*") == Counter(expected_divergence(rows, audit))


def test_audit_is_exact_for_counts_in_the_trillions(spark, monkeypatch):
    def count_terms_scaled(docs):
        return count_terms(docs).withColumn("count", F.col("count") * 10**12)

    monkeypatch.setattr(divergence, "count_terms", count_terms_scaled)
    rows = [("yes " * 99 + "maybe", "en", "a"), ("no", "en", "b")] * 3
    assert row_multiset(
        audit_sources(create_df(spark, rows, CORPUS_SCHEMA)), "*"
    ) == Counter(expected_divergence(rows, weight=10**12))


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_df(spark, [], CORPUS_SCHEMA)).collect() == []


def test_job_audits_full_corpus(spark, small_chain):
    result = jobs.source_divergence(spark, small_chain)
    assert [dtype for _, dtype in result.dtypes] == ["string"] * 4 + ["bigint", "int"]
    rows = read_corpus(spark, small_chain).select("text", "lang", "source").collect()
    assert row_multiset(
        result, "lang", "source", "part", "item", "value", "rank"
    ) == Counter(expected_divergence(rows))
