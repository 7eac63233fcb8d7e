"""Test the recurrent network's gradients and language identification on held-out documents."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.language_id import MARGIN, LanguageIdentifier, TrainingSettings
from shelfcast.llm.recurrent import PADDING, NUM_SYMBOLS, Network
from shelfcast.llm.tables import in_fold, read_corpus
from shelfcast.llm.texts import Texts
from tests.llm.corpora import SCHEMA, row_multiset, create_df

LABELLED_SCHEMA = f"{SCHEMA}, lang string"
FAST_TRAINING = TrainingSettings(steps=60, batch=16, unrolled=32)
# Two synthetic languages that share an alphabet and differ only in letter order.
UP, DOWN = "abc " * 30, "cba " * 30
EXAMPLES = [
    (1, UP, "up"),
    (2, DOWN, "down"),
    (3, "xyz", None),
    (None, None, "void"),
    (5, "123", "digits"),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        create_df(spark, EXAMPLES, LABELLED_SCHEMA), FAST_TRAINING
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(param.astype(float) for param in Network.random(4, 3, rng)))
    symbols = rng.choice([0, 97, 255, PADDING], (7, 5))
    labels = rng.integers(3, size=5)
    for weights, gradient in zip(network, network.gradients(symbols, labels)[1]):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        losses = []
        for step in (1, -2, 1):
            weights += step * perturbation
            losses.append(network.gradients(symbols, labels)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_labels_each_position_of_mixed_language_text(identifier):
    assert identifier.languages == ("down", "up")
    ((text_indices, probabilities),) = identifier.label_positions(
        Texts.of(pa.array([UP * 3 + DOWN * 4, "", DOWN]))
    )
    labels = probabilities.argmax(axis=0).T[probabilities.any(axis=0).T]
    assert (
        text_indices.tolist() == [0, 0, 0, 0, 2]
        and (labels == [1] * 360 + [0] * 600).mean() > 0.97
    )


def reference_forward_pass(network, symbols):
    """Compute a sequence's probabilities with the textbook GRU equations, one symbol and direction at a time."""
    logits = np.tile(network.bias.ravel(), (len(symbols), 1)).astype(float)
    for direction, positions in enumerate(
        (range(len(symbols)), reversed(range(len(symbols))))
    ):
        state = np.zeros(network.inputs.shape[-1])
        for position in positions:
            input_proj = network.inputs[:, direction * NUM_SYMBOLS + symbols[position]]
            hidden_proj = state @ network.recurrent
            update, reset = 1 / (
                1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2, direction]))
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2, direction]
            )
            logits[position] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_network_matches_reference_and_windowed_score_approximates_full_pass(
    spark, identifier
):
    text = UP * 5 + DOWN * 2 + UP
    symbols = np.array([*[PADDING] * MARGIN, *text.encode(), *[PADDING] * MARGIN])
    expected = reference_forward_pass(identifier.network, symbols)
    assert identifier.network.probabilities(symbols[:, None])[
        ..., 0
    ].T == pytest.approx(expected, abs=1e-4)
    score = identifier.identify(create_df(spark, [(1, text)])).first().score
    assert score == pytest.approx(
        expected[MARGIN:-MARGIN].mean(axis=0).max(), abs=0.005
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_chain, tmp_path):
    relabelled = F.when(in_fold(3, 1), "made up").otherwise(F.col("lang"))
    read_corpus(spark, small_chain).withColumn("lang", relabelled).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original, changed = (
        jobs.language_identification(spark, data_dir)
        for data_dir in (small_chain, str(tmp_path))
    )
    assert row_multiset(changed, "*") == row_multiset(original, "*")


def test_long_text_is_scored_without_truncation(spark, identifier):
    row = identifier.identify(create_df(spark, [(1, UP * 2000 + DOWN * 6000)])).first()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.02))


def test_texts_without_letters_are_undetermined_and_rejected(spark, identifier):
    docs = create_df(
        spark, [(1, None), (2, ""), (3, "12 € …"), (None, UP), (4, DOWN), (4, DOWN)]
    )
    predictions = identifier.identify(docs).selectExpr(
        "doc_id", "lang_pred", "round(score) AS score"
    )
    undetermined = [(doc_id, "und", 0) for doc_id in (1, 2, 3)]
    identified = [(None, "up", 1), *[(4, "down", 1)] * 2]
    assert row_multiset(predictions, "*") == Counter(undetermined + identified)
    assert identifier.accepted(docs).columns == docs.columns
    assert row_multiset(identifier.accepted(docs), "doc_id") == Counter(
        [(None,), (4,), (4,)]
    )
    assert identifier.identify(create_df(spark, [])).collect() == []


def test_tie_resolves_to_first_language(spark, identifier):
    zero_weight_model = LanguageIdentifier(
        identifier.languages, Network(*map(np.zeros_like, identifier.network))
    )
    assert row_multiset(
        zero_weight_model.identify(create_df(spark, [(1, "語")])), "lang_pred", "score"
    ) == Counter([("down", 0.5)])


@pytest.mark.parametrize("rows, verdict", [([], ("und", 0)), (EXAMPLES[:1], ("up", 1))])
def test_fit_handles_fewer_than_two_languages(spark, rows, verdict):
    identifier = LanguageIdentifier.fit(
        create_df(spark, rows, LABELLED_SCHEMA), FAST_TRAINING
    )
    docs = create_df(spark, [(1, "a"), (2, "2")])
    assert row_multiset(identifier.identify(docs), "lang_pred", "score") == Counter(
        [verdict, ("und", 0)]
    )
    assert row_multiset(identifier.accepted(docs), "doc_id") == Counter([(1,)])


def test_training_ignores_ids_and_row_order(spark, identifier):
    retrained = LanguageIdentifier.fit(
        create_df(
            spark, [(9, *row[1:]) for row in reversed(EXAMPLES)], LABELLED_SCHEMA
        ),
        FAST_TRAINING,
    )
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_held_out_documents_are_identified(spark, medium_chain):
    labels = read_corpus(spark, medium_chain).select("doc_id", "lang")
    rows = (
        jobs.language_identification(spark, medium_chain)
        .join(labels, "doc_id")
        .collect()
    )
    assert len(rows) == labels.count()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
