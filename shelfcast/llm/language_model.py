"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order.
The weights are bucketed by the length of the longest context seen in training and the floor of log2 of its count.
They are learned by expectation-maximisation on a validation fold of the training documents, which is excluded from
the counts for that step. Scoring uses the counts from all training documents.

N-grams are never pruned, and no n-gram table is broadcast or collected. N-grams are keyed by 64-bit hashes, so
among ten trillion distinct n-grams about one in two million collides with another and shares its count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.blocks import BLOCK_BYTES, BlockTable, BlockRole, lookup_counts
from shelfcast.llm.hashing import combine_hashes
from shelfcast.llm.ranges import row_sums
from shelfcast.llm.tables import constant, select_id_and_text, stored, text_hash
from shelfcast.llm.tasks import Columns
from shelfcast.llm.texts import Texts
from shelfcast.operators.joins import union_all

# Arbitrary hash values for the start-of-document padding and the end-of-document token.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0xA4093822299F31D0)
_BYTES_PER_TOKEN = 6
# Buckets per order: one for each power of two that a count can reach.
FREQUENCY_CLASSES = 64


@dataclass(frozen=True)
class InterpolationSettings:
    """Settings for the interpolated n-gram model.

    Attributes:
        order: Maximum n-gram length.
        parts: Number of folds of the training documents; one is the validation fold used to learn the weights. Folds
            are assigned by text hash, so a validation document has no exact duplicate in the retained folds.
        tolerance: Training stops when the mean log-likelihood per validation token improves by less than this.
        max_steps: Maximum number of EM iterations.
        block_bytes: Bytes of text that a task processes at a time; does not affect the result.
    """

    order: int = 3
    parts: int = 10
    tolerance: float = 1e-3
    max_steps: int = 25
    block_bytes: int = BLOCK_BYTES


class TokenTotals(NamedTuple):
    """Training token counts: distinct, total, and total excluding the validation fold."""

    vocabulary: int
    tokens: int
    retained: int


class TokenEstimates(NamedTuple):
    """Per-token unigram counts, buckets and probability estimates (one row per order, from 0) for a block."""

    offsets: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray
    estimates: np.ndarray


@dataclass(frozen=True)
class InterpolatedModel:
    """A corpus, the training counts of all its n-grams, and the mixture ``weights[bucket, order]``."""

    blocks: BlockTable
    counts: DataFrame
    totals: TokenTotals
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        training: Column,
        settings: InterpolationSettings = InterpolationSettings(),
    ) -> InterpolatedModel:
        """Train on the documents where ``training`` is true, and look up n-gram counts for all documents.

        Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. A null or
        empty text yields only the end token. All rows are included, even duplicates and rows with a null id. Texts are
        loaded in full, so the longest must fit in one task, with about 20 bytes of working memory per byte of prose
        and up to 60 for one-letter words. Other columns are read only by ``training`` and are not returned.
        """
        is_validation = F.pmod(text_hash(), F.lit(settings.parts)) == 0
        training_role = F.when(is_validation, BlockRole.SET_ASIDE.value).otherwise(
            BlockRole.RETAINED.value
        )
        role = F.when(training, training_role).otherwise(BlockRole.UNCOUNTED.value)
        blocks = BlockTable.pack(
            select_id_and_text(docs, role=role), settings.block_bytes
        )
        # Count one order at a time so that only one order's shuffle files are on disk.
        counts_by_order = [
            blocks.count(
                partial(_highest_order_keys, order), _BYTES_PER_TOKEN
            ).withColumn("order", F.lit(order))
            for order in range(settings.order, 0, -1)
        ]
        unigram_sums = (
            counts_by_order[-1]
            .agg(F.sum("n_keys"), F.sum("n_all"), F.sum("n_retained"))
            .first()
        )
        counts_df = union_all(counts_by_order)
        totals = TokenTotals(*(value or 0 for value in unigram_sums))
        events_df = _held_out_events(blocks, counts_df, totals, settings.order)
        return cls(blocks, counts_df, totals, learn_weights(events_df, settings))

    def scores(self) -> DataFrame:
        """Score the full text of every document in the corpus.

        If there are no training documents, each token has probability 1 and both scores are 0. An empty corpus
        returns no rows.

        Returns:
            One row per input row with ``doc_id``, ``held_out`` (not used for training), ``n_tokens``, ``n_known``
            (tokens seen in training), ``train_tokens``, and the text's log10 probability under an add-one unigram
            model (``base_score``) and under this model (``score``).
        """
        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
            "score double"
        )
        lookup_df = self.counts.select("block", "order", "bucket", "width", "counts")
        return self.blocks.revisit(
            lookup_df, partial(_score, self.totals, self.weights), schema
        )


def learn_weights(events_df: DataFrame, settings: InterpolationSettings) -> np.ndarray:
    """Fit mixture weights that maximise the validation likelihood. Each EM iteration aggregates all events once.

    ``events_df`` has a ``bucket``, the estimates ``p0``, ``p1``, etc., and the ``count`` of tokens with those values.
    Each usable estimate gets a pseudocount of one, so its weight never drops to zero. A bucket with no events takes
    the weights of the nearest non-empty frequency bucket of the same order.
    """
    orders = np.arange(settings.order + 1)
    order_mask = orders <= np.repeat(orders, FREQUENCY_CLASSES)[:, None]
    weights = order_mask / order_mask.sum(axis=1, keepdims=True)
    has_events = np.zeros(len(weights), bool)
    log_likelihood = -np.inf
    for _ in range(settings.max_steps):
        bucket_stats = _expected_counts(events_df, weights)
        if not len(bucket_stats):
            break
        buckets = bucket_stats[:, 0].astype(int)
        expected_counts = bucket_stats[:, 2:]
        smoothed_counts = expected_counts + order_mask[buckets]
        weights[buckets], has_events[buckets] = (
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True),
            True,
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = bucket_stats[:, 1].sum() / expected_counts.sum()
        if log_likelihood - prev_log_likelihood < settings.tolerance:
            break
    for buckets in np.arange(len(weights)).reshape(-1, FREQUENCY_CLASSES):
        observed_buckets = buckets[has_events[buckets]]
        if len(observed_buckets):
            weights[buckets] = weights[
                observed_buckets[
                    np.abs(buckets[:, None] - observed_buckets).argmin(axis=1)
                ]
            ]
    return weights


def _expected_counts(events_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Run the E-step, returning one row per non-empty bucket: its id, log-likelihood and expected count per order."""
    bucket_weights = constant(weights.tolist(), "array<array<double>>")[F.col("bucket")]
    terms = [
        bucket_weights[order] * F.col(f"p{order}") for order in range(weights.shape[1])
    ]
    mixture = sum(terms)
    count_aggs = [F.sum(F.col("count") * term / mixture) for term in terms]
    return np.array(
        events_df.groupBy("bucket")
        .agg(F.sum(F.col("count") * F.ln(mixture)), *count_aggs)
        .coalesce(1)
        .collect()
    )


def _held_out_events(
    blocks: BlockTable, counts_df: DataFrame, totals: TokenTotals, order: int
) -> DataFrame:
    """Estimate validation token probabilities from the retained folds, and count tokens by bucket and estimates."""
    estimate_columns = [f"p{length}" for length in range(order + 1)]

    def compute_events(_: int, docs: pa.Table, replies: pa.Table) -> Columns:
        token_stats = _compute_token_estimates(
            docs, replies, "retained", order, totals.retained, totals.vocabulary
        )
        return {"bucket": token_stats.buckets} | dict(
            zip(estimate_columns, token_stats.estimates)
        )

    lookup_df = counts_df.filter(F.length("retained") > 0).select(
        "block", "order", "bucket", "width", "retained"
    )
    schema = ", ".join(["bucket int", *(f"{name} double" for name in estimate_columns)])
    return stored(
        blocks.with_role(BlockRole.SET_ASIDE)
        .revisit(lookup_df, compute_events, schema)
        .groupBy("bucket", *estimate_columns)
        .count()
    )


def _ngram_keys(texts: Texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token, for orders 1 to ``order``, and each text's token offset."""
    words = texts.lower().words()
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = [np.insert(words.hashes(), words.offsets[1:], _END)]
    for _ in range(order - 1):
        keys.append(combine_hashes(_lag_values(keys[-1], offsets, _START), keys[0]))
    return keys, offsets


def _highest_order_keys(order: int, texts: Texts) -> np.ndarray:
    return _ngram_keys(texts, order)[0][-1]


def _lag_values(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _compute_token_estimates(
    docs: pa.Table,
    replies: pa.Table,
    count_column: str,
    order: int,
    total_tokens: int,
    vocab_size: int,
) -> TokenEstimates:
    keys_by_order, offsets = _ngram_keys(Texts.of(docs["text"]), order)
    counts = [
        lookup_counts(replies.filter(pc.equal(replies["order"], n)), keys, count_column)
        for n, keys in enumerate(keys_by_order, 1)
    ]
    estimates = np.full((order + 1, offsets[-1]), 1 / (vocab_size + 1))
    highest_order = np.zeros(offsets[-1], np.int32)
    frequency = np.ones(offsets[-1], np.int64)
    context_counts = np.full(offsets[-1], total_tokens)
    for length, ngram_counts in enumerate(counts, 1):
        np.divide(ngram_counts, np.maximum(context_counts, 1), out=estimates[length])
        highest_order += context_counts > 0
        frequency = np.where(context_counts > 0, context_counts, frequency)
        # Every n-gram is followed by a token unless it ends a text, so its count is also its context count.
        # The start-of-document context has the same count as the end token.
        context_counts = _lag_values(ngram_counts, offsets, counts[0][-1])
    return TokenEstimates(
        offsets,
        counts[0],
        highest_order * FREQUENCY_CLASSES + np.frexp(frequency)[1] - 1,
        estimates,
    )


def _score(
    totals: TokenTotals, weights: np.ndarray, _: int, docs: pa.Table, replies: pa.Table
) -> Columns:
    token_stats = _compute_token_estimates(
        docs, replies, "counts", weights.shape[1] - 1, totals.tokens, totals.vocabulary
    )
    mixture = sum(
        weight[token_stats.buckets] * estimate
        for weight, estimate in zip(weights.T, token_stats.estimates)
    )
    add_one_probs = (token_stats.counts + 1) / (totals.tokens + totals.vocabulary + 1)
    return {
        "doc_id": docs["doc_id"],
        "held_out": docs["role"].to_numpy() == BlockRole.UNCOUNTED,
        "n_tokens": np.diff(token_stats.offsets),
        "n_known": row_sums(token_stats.counts > 0, token_stats.offsets),
        "train_tokens": np.full(len(docs), totals.tokens),
        "base_score": row_sums(np.log10(add_one_probs), token_stats.offsets),
        "score": row_sums(np.log10(mixture), token_stats.offsets),
    }
