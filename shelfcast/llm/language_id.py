"""Language identification with a recurrent network that labels every byte of a text.

Texts are split into windows with a context margin on both sides, so the windows of a very long document are processed
in parallel with bounded memory and every byte is labelled exactly once. Document probabilities are the mean of the
per-byte probabilities, so a text split evenly between two languages scores about 0.5 for each.
ASCII letters are lowercased, so their case does not affect predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ranges import (
    coverage_mask,
    members,
    lengths_to_offsets,
    row_indices,
    batch_slices,
)
from shelfcast.llm.recurrent import PADDING, Network, train
from shelfcast.llm.tables import select_id_and_text, text_hash
from shelfcast.llm.tasks import repartition_if_small
from shelfcast.llm.texts import Texts
from shelfcast.workers import ship_library_to_executors

UNDETERMINED = "und"
WINDOW, MARGIN = 256, 12
WINDOWS_PER_BATCH = 512
BYTES_PER_BATCH = 4 * 1024 * 1024


@dataclass(frozen=True)
class TrainingSettings:
    """Network size, training sample limits and training schedule.

    Attributes:
        units: Hidden state size per direction.
        rows_per_language: Approximate number of distinct texts sampled by hash for each label.
        max_rows: Hard limit on the total number of sampled rows; the largest languages are truncated first.
        bytes_per_row: Maximum bytes sampled per row, starting at a pseudorandom offset anywhere in the text.
        steps: Number of training batches.
        batch: Number of sequences per batch.
        unrolled: Sequence length in bytes, which limits backpropagation through time.
    """

    units: int = 8
    rows_per_language: int = 1000
    max_rows: int = 50_000
    bytes_per_row: int = 1024
    steps: int = 300
    batch: int = 48
    unrolled: int = 64
    rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels, in sorted order."""

    languages: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> LanguageIdentifier:
        """Train on a bounded sample of the rows with a non-null ``lang`` and at least one letter in ``text``.

        The result does not depend on ids, row order or partitioning. If no rows qualify, the model has no languages.
        """
        sample = _training_sample(labelled_df, settings)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(settings.seed)
        network = Network.random(settings.units, len(languages), rng)
        texts = Texts.of(sample["text"])
        max_offsets = np.maximum(
            np.diff(texts.offsets) + 2 * MARGIN - settings.unrolled, 0
        )
        symbols, starts = _pad_texts(texts, settings.unrolled + max_offsets)

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            text_indices = rng.integers(len(texts), size=settings.batch)
            sequence_starts = starts[text_indices] + rng.integers(
                max_offsets[text_indices] + 1
            )
            return (
                symbols[sequence_starts + np.arange(settings.unrolled)[:, None]],
                labels[text_indices],
            )

        train(
            network,
            sample_batch,
            settings.steps if len(languages) > 1 else 0,
            settings.rate,
        )
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most probable language (``lang_pred``) and its probability (``score``).

        Predictions use the full text and nothing else. A text that is null or has no letters gets ``und`` with score
        0, as does every text if the model has no languages. Ties go to the language that sorts first. Duplicate rows
        get identical results, and empty input returns no rows. Other columns are neither read nor returned.
        """
        predictions_df = repartition_if_small(select_id_and_text(docs)).select(
            "doc_id", self._verdict(docs).alias("verdict")
        )
        return predictions_df.select("doc_id", "verdict.*")

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``, keeping all columns.

        If the model has no languages, rows cannot be scored and only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(_has_letter(F.col("text")))
        predictions_df = docs.select(
            F.struct("*").alias("row"), self._verdict(docs).alias("verdict")
        )
        is_confident = (F.col("verdict.lang_pred") != UNDETERMINED) & (
            F.col("verdict.score") >= min_score
        )
        return predictions_df.filter(is_confident).select("row.*")

    def label_positions(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window batches in order: each window's text index and probabilities ``[language, position, window]``.

        Positions beyond the end of a text have probability 0 for every language.
        """
        window_counts = -(-np.diff(texts.offsets) // WINDOW)
        symbols, starts = _pad_texts(texts, window_counts * WINDOW + 2 * MARGIN)
        text_indices = row_indices(lengths_to_offsets(window_counts))
        window_starts = starts[text_indices] + WINDOW * members(
            np.zeros_like(window_counts), window_counts
        )
        for start in range(0, len(window_starts), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            windows = sliding_window_view(symbols, WINDOW + 2 * MARGIN)[
                window_starts[batch]
            ].T.copy()
            probabilities = self.network.probabilities(windows)
            probabilities *= windows != PADDING
            yield text_indices[batch], probabilities[:, MARGIN:-MARGIN]

    def _verdict(self, docs: DataFrame) -> Column:
        ship_library_to_executors(docs.sparkSession)
        text = F.col("text").cast("string")
        valid_text = F.when(_has_letter(text) & bool(self.languages), text)
        # Mark the UDF nondeterministic so that filtering on its result does not make Spark rerun it for each field.
        return F.arrow_udf(
            self._classify, "lang_pred string, score double"
        ).asNondeterministic()(valid_text)

    def _classify(self, texts: pa.Array) -> pa.Array:
        # Label 0 is "und", which argmax selects only for null or empty texts.
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        scores = np.zeros((1 + len(self.languages), len(texts)))
        for batch in batch_slices(lengths, BYTES_PER_BATCH):
            for text_indices, probabilities in self.label_positions(
                Texts.of(texts[batch])
            ):
                np.add.at(
                    scores[1:].T,
                    batch.start + text_indices,
                    probabilities.sum(axis=1).T,
                )
        scores /= np.maximum(lengths, 1)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, np.minimum(scores.max(axis=0), 1)], ["lang_pred", "score"]
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _training_sample(labelled_df: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Sample excerpts from the distinct texts with the lowest hashes in each language.

    A text's rank within its language (``place``) is estimated from its hash and the language's distinct text count.
    This filters out unsampled rows during the scan and avoids shuffling a whole language into one task.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    valid_df = valid_df.select(
        F.col("lang").cast("string"),
        F.col("text").cast("binary"),
        text_hash().alias("draw"),
    )
    language_counts_df = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    top_languages_df = F.broadcast(
        language_counts_df.orderBy(F.desc("texts"), "lang").limit(settings.max_rows)
    )
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    start = F.pmod(
        "draw", F.greatest(F.length("text") - settings.bytes_per_row, F.lit(0)) + 1
    ).cast("int")
    sample_df = valid_df.join(top_languages_df, "lang").select(
        approx_rank.alias("place"),
        "lang",
        F.substring("text", start + 1, settings.bytes_per_row).alias("text"),
    )
    sample_df = sample_df.filter(
        F.col("place") <= settings.rows_per_language
    ).distinct()
    return (
        sample_df.orderBy("place", "lang")
        .limit(settings.max_rows)
        .select("lang", "text")
        .toArrow()
    )


def _pad_texts(
    texts: Texts, padded_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to its given length, including a leading margin, and return the symbols and segment starts."""
    padded_offsets = lengths_to_offsets(padded_lengths)
    symbols = np.full(padded_offsets[-1], PADDING, np.int16)
    starts = padded_offsets[:-1]
    symbols[
        coverage_mask(
            starts + MARGIN, starts + MARGIN + np.diff(texts.offsets), len(symbols)
        )
    ] = texts.lower().data
    return symbols, starts
