"""Test the interpolated language model against pure Python n-gram counts."""

from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shelfcast.llm import blocks, jobs
from shelfcast.llm.language_model import (
    FREQUENCY_CLASSES,
    InterpolatedModel,
    InterpolationSettings,
    learn_weights,
)
from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_df,
    edge_case_texts,
    random_text,
    make_overlapping_docs,
    split_words,
)


def extract_trigrams(text):
    tokens = [" start", " start", *split_words(ascii_lower(text)), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def make_reference_estimator(texts, vocab_size):
    """Return a function that maps a trigram to its bucket and its uniform, unigram, bigram and trigram estimates."""
    ngram_counts = Counter(
        gram[start:]
        for text in texts
        for gram in extract_trigrams(text)
        for start in range(3)
    )
    context_counts = Counter(
        gram[start:-1]
        for text in texts
        for gram in extract_trigrams(text)
        for start in range(3)
    )

    def estimate(gram):
        suffixes = [
            gram[start:] for start in (2, 1, 0) if context_counts[gram[start:-1]]
        ]
        probs = [
            ngram_counts[suffix] / context_counts[suffix[:-1]] for suffix in suffixes
        ] + [0] * (3 - len(suffixes))
        return len(suffixes) * FREQUENCY_CLASSES + context_counts[
            suffixes[-1][:-1]
        ].bit_length() - 1, [1 / (vocab_size + 1), *probs]

    return estimate


@pytest.mark.parametrize(
    "cohort", [blocks.BLOCKS_PER_COHORT, 5], ids=["direct", "through_relays"]
)
def test_weights_and_scores_match_reference(spark, monkeypatch, cohort):
    monkeypatch.setattr(blocks, "BLOCKS_PER_COHORT", cohort)
    rows = (
        make_overlapping_docs(1, 80)
        + edge_case_texts() * 2
        + [(None, "No id"), (1, random_text(3, 70_000, vocabulary=3))]
    )
    settings = InterpolationSettings(
        parts=3, max_steps=3, tolerance=0, block_bytes=3000
    )
    model = InterpolatedModel.fit(
        create_df(spark, rows), F.col("doc_id") % 4 != 0, settings
    )
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 4]
    counts = Counter(gram[2] for text in train_texts for gram in extract_trigrams(text))

    def in_deleted_fold(text):
        return (
            42 if text is None else int.from_bytes(xxh64_digest(text, 42), signed=True)
        ) % 3 == 0

    retained_estimator = make_reference_estimator(
        [text for text in train_texts if not in_deleted_fold(text)], len(counts)
    )
    events = [
        retained_estimator(gram)
        for text in filter(in_deleted_fold, train_texts)
        for gram in extract_trigrams(text)
    ]
    for bucket in {bucket for bucket, _ in events}:
        order_mask = np.arange(4) <= bucket // FREQUENCY_CLASSES
        weights, estimates = order_mask, np.array(
            [estimates for event_bucket, estimates in events if event_bucket == bucket]
        )
        for _ in range(3):
            weights = order_mask + (
                weights * estimates / (estimates @ weights)[:, None]
            ).sum(axis=0)
        assert model.weights[bucket] == pytest.approx(weights / weights.sum())

    estimate = make_reference_estimator(train_texts, len(counts))
    expected = []
    for doc_id, text in rows:
        token_freqs = [counts[gram[2]] for gram in extract_trigrams(text)]
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1)) * n
            for count, n in Counter(token_freqs).items()
        )
        score = sum(
            log10(model.weights[bucket] @ estimates)
            for bucket, estimates in map(estimate, extract_trigrams(text))
        )
        expected.append(
            (
                doc_id,
                not (doc_id or 0) % 4,
                len(token_freqs),
                np.count_nonzero(token_freqs),
                counts.total(),
                base_score,
                score,
            )
        )

    def to_sorted_array(results):
        return np.array(
            sorted(map(tuple, results), key=lambda row: (str(row[0]), row[2])), float
        )

    np.testing.assert_allclose(
        to_sorted_array(model.scores().collect()), to_sorted_array(expected), rtol=1e-9
    )
    for context in [
        (" start", " start"),
        ("la", "la"),
        ("unseen", "la"),
        ("la", "unseen"),
    ]:
        outcomes = [estimate((*context, token)) for token in [*counts, "unknown"]]
        assert sum(
            model.weights[bucket] @ estimates for bucket, estimates in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "cohort", [blocks.BLOCKS_PER_COHORT, 5], ids=["direct", "through_relays"]
)
def test_large_corpus_scales_beyond_session_shuffle_partitions(
    cluster_like, monkeypatch, cohort
):
    def fit_and_score():
        settings = InterpolationSettings(order=1, max_steps=1, block_bytes=3000)
        return InterpolatedModel.fit(
            create_df(cluster_like, rows), F.col("doc_id") % 4 != 0, settings
        ).scores()

    rows = make_overlapping_docs(1, 80)
    expected = dict(fit_and_score().select("doc_id", "score").collect())
    monkeypatch.setattr(blocks, "BLOCKS_PER_COHORT", cohort)
    monkeypatch.setattr(
        blocks, "TEXT_PER_TASK", sum(len(text) for _, text in rows) // 7
    )
    result = fit_and_score()
    assert result.rdd.getNumPartitions() >= 7
    assert dict(result.select("doc_id", "score").collect()) == pytest.approx(expected)


def test_expectation_maximisation_recovers_known_mixture(spark):
    bucket = FREQUENCY_CLASSES + 5
    outcomes = [(bucket, 0.9, 0.1, 34_000), (bucket, 0.1, 0.9, 66_000)]
    events = (
        spark.createDataFrame(outcomes, "bucket int, p0 double, p1 double, count long")
        .coalesce(1)
        .cache()
    )
    weights = learn_weights(events, InterpolationSettings(order=1, tolerance=1e-5))
    assert weights[bucket] == pytest.approx([0.3, 0.7], abs=0.005)
    assert (weights[bucket + 9] == weights[bucket]).all()


def test_fit_handles_empty_training_set(spark):
    scores = InterpolatedModel.fit(
        create_df(spark, [(1, "a b")]), F.lit(False), InterpolationSettings(order=1)
    ).scores()
    assert row_multiset(scores, "*") == Counter([(1, True, 3, 0, 0, 0, 0)])
    assert (
        InterpolatedModel.fit(
            create_df(spark, []), F.lit(True), InterpolationSettings(order=1)
        )
        .scores()
        .collect()
        == []
    )


def test_model_beats_add_one_unigram_baseline_on_held_out_documents(
    spark, medium_chain
):
    rows = jobs.language_model_scores(spark, medium_chain).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
