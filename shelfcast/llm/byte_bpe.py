"""Byte-level BPE tokenization over overlapping chunks, so that one long text can be distributed across many tasks.

Each chunk is pre-tokenized into pieces independently. A chunk may start or end mid-piece, so its first and last piece
boundaries can be wrong. However, the split pattern has no lookbehind: once two adjacent chunks share a boundary, they
agree from there on. That shared boundary is their ``seam``. Each chunk then encodes the pieces between its two seams.

A text that fits in a single chunk skips chunking and is encoded directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfcast.llm.byte_ranks import Vocabulary
from shelfcast.llm.ranges import lengths_to_offsets
from shelfcast.llm.tables import select_id_and_text, stored
from shelfcast.llm.tasks import Columns, map_chunks, repartition_if_small
from shelfcast.llm.texts import Texts
from shelfcast.llm.tokens import TOKEN_DTYPE
from shelfcast.operators.joins import union_all
from shelfcast.session import estimate_expansion_partitions

# The last two piece boundaries of a chunk, including its end, may be artifacts of truncating the text.
PROVISIONAL_BOUNDARIES = 2

# Multiplier for the chunk size and overlap on retry, when adjacent chunks share no boundary.
OVERLAP_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking config: a chunk starts every ``size`` characters and overlaps the next by ``overlap`` characters.

    Both settings affect performance only, never the token ids.
    """

    size: int = 32_768
    overlap: int = 1_024

    def __post_init__(self) -> None:
        if not 1 <= self.overlap <= self.size:
            raise ValueError(
                "The overlap must be at least 1 and at most the size of a chunk."
            )

    def cut(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield (start offset, chunk) pairs. Only the last chunk reaches the end of the text."""
        starts = range(0, max(len(text) - self.overlap, 1), self.size)
        return (
            (start, text[start : start + self.size + self.overlap]) for start in starts
        )

    def widened(self) -> ChunkSettings:
        """Return larger settings for retrying a text that has a piece too long for the current overlap."""
        return ChunkSettings(
            self.size * OVERLAP_GROWTH_FACTOR, self.overlap * OVERLAP_GROWTH_FACTOR
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, chunking: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Encode each text to the same token ids that tiktoken produces for the full text, without special tokens.

    Null or empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Special token strings are treated as
    ordinary text. Ties between merges within a piece resolve to the leftmost. Rows are encoded independently of their
    id and are not deduplicated. Other columns are neither read nor returned; empty input returns no rows.

    A long text is fully loaded, using a few times its size in memory, only for chunking and for concatenating its ids.
    If two adjacent chunks share no boundary, the text is retried with larger chunks.

    Returns:
        Per row: ``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit integers) and ``n_tokens``.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts_df = select_id_and_text(docs).withColumn(
        "text", F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )
    is_short = F.octet_length("text") <= chunking.size
    encoded_dfs = [
        map_chunks(
            repartition_if_small(texts_df.filter(is_short)),
            partial(_encode_whole, vocabulary_bc),
            "doc_id long, ids binary",
        )
    ]

    pending_df = stored(
        texts_df.filter(~is_short).withColumn("serial", F.monotonically_increasing_id())
    )
    while not pending_df.isEmpty():
        chunks_df = _split_chunks(pending_df, vocabulary_bc, chunking)
        bounds_df = stored(_resolve_chunk_boundaries(chunks_df))
        encoded_dfs.append(
            _encode_and_merge_chunks(
                chunks_df, bounds_df.filter("stitched"), vocabulary_bc
            )
        )
        unresolved_df = bounds_df.filter("NOT stitched")
        if unresolved_df.isEmpty():
            break
        pending_df = stored(pending_df.join(unresolved_df, "serial", "left_semi"))
        chunking = chunking.widened()
    n_tokens = (F.octet_length("ids") / TOKEN_DTYPE.itemsize).cast("long")
    return union_all(encoded_dfs).select(
        "doc_id", F.col("ids").alias("token_ids"), n_tokens.alias("n_tokens")
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, replacing that column with ``decoded``.

    The output is binary because a token sequence can start or end mid-character. Null ids decode to empty bytes, and an
    out-of-vocabulary id fails the job. Other columns pass through, but an existing ``decoded`` column is overwritten.
    """
    vocabulary_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    input_df = encoded_df.drop("decoded")
    schema = StructType(
        [*input_df.drop("token_ids").schema, StructField("decoded", BinaryType())]
    )
    return map_chunks(
        input_df, partial(_decode, vocabulary_bc), schema.toDDL(), column="token_ids"
    )


def _split_chunks(
    texts_df: DataFrame, vocabulary: Broadcast, chunking: ChunkSettings
) -> DataFrame:
    """Split texts into chunks, each with its piece ``boundaries`` and the subsets it may share with adjacent chunks."""
    chunk_schema = "serial long, doc_id long, start int, text string"
    chunks_df = map_chunks(
        texts_df, partial(_slice_texts, chunking), chunk_schema
    ).repartition(estimate_expansion_partitions(texts_df), "serial", "start")
    boundary_schema = "boundaries array<int>, opening array<int>, closing array<int>"
    return stored(
        map_chunks(
            chunks_df,
            partial(_find_boundaries, vocabulary, chunking),
            f"{chunk_schema}, {boundary_schema}",
        )
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute the range each chunk encodes. ``stitched`` flags texts whose adjacent chunks all share a boundary."""
    doc_window = Window.partitionBy("serial")
    ordered_window = doc_window.orderBy("start")
    shared_boundary = F.array_min(
        F.array_intersect(F.lag("closing").over(ordered_window), "opening")
    )
    bounds_df = chunks.select(
        "serial",
        "start",
        F.when(F.col("start") == 0, 0).otherwise(shared_boundary).alias("seam"),
    )
    return bounds_df.withColumns(
        {
            "next_seam": F.lead("seam").over(ordered_window),
            "stitched": F.bool_and(F.col("seam").isNotNull()).over(doc_window),
        }
    )


def _encode_and_merge_chunks(
    chunks: DataFrame, bounds_df: DataFrame, vocabulary: Broadcast
) -> DataFrame:
    joined_df = chunks.drop("opening", "closing").join(bounds_df, ["serial", "start"])
    encoded_df = map_chunks(
        joined_df,
        partial(_encode_chunks, vocabulary),
        "serial long, doc_id long, start int, ids binary",
    )
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY start)")
    return (
        encoded_df.groupBy("serial", "doc_id")
        .agg(concatenated_ids.alias("ids"))
        .drop("serial")
    )


def _encode_whole(vocabulary: Broadcast, docs: pa.RecordBatch) -> Columns:
    pretokenize = vocabulary.value.pieces
    encode = vocabulary.value.encode
    return {
        "doc_id": docs["doc_id"],
        "ids": [encode(pretokenize(text)) for text in docs["text"].to_pylist()],
    }


def _decode(vocabulary: Broadcast, rows: pa.RecordBatch) -> Columns:
    decoded = vocabulary.value.decode(Texts.of(rows["token_ids"])).to_arrow()
    return {name: rows[name] for name in rows.schema.names if name != "token_ids"} | {
        "decoded": decoded
    }


def _slice_texts(chunking: ChunkSettings, docs: pa.RecordBatch) -> Columns:
    indexed_texts = enumerate(docs["text"].to_pylist())
    row_indices, starts, chunks = zip(
        *((i, *chunk) for i, text in indexed_texts for chunk in chunking.cut(text))
    )
    doc_keys = docs.select(["serial", "doc_id"]).take(list(row_indices))
    return {
        "serial": doc_keys["serial"],
        "doc_id": doc_keys["doc_id"],
        "start": starts,
        "text": chunks,
    }


def _find_boundaries(
    vocabulary: Broadcast, chunking: ChunkSettings, chunks: pa.RecordBatch
) -> Columns:
    boundary_columns = {"boundaries": [], "opening": [], "closing": []}
    for start, text in zip(chunks["start"].to_pylist(), chunks["text"].to_pylist()):
        boundaries = lengths_to_offsets(
            np.fromiter(map(len, vocabulary.value.pieces(text)), np.int64)
        )
        stable_boundaries = boundaries[:-PROVISIONAL_BOUNDARIES]
        boundary_columns["boundaries"].append(boundaries)
        boundary_columns["opening"].append(
            start + boundaries[boundaries <= chunking.overlap]
        )
        boundary_columns["closing"].append(
            start + stable_boundaries[stable_boundaries >= chunking.size]
        )
    return dict(zip(chunks.schema.names, chunks.columns)) | boundary_columns


def _encode_chunks(vocabulary: Broadcast, chunks: pa.RecordBatch) -> Columns:
    ids = []
    for chunk, boundary_list in zip(
        chunks.drop_columns("boundaries").to_pylist(), chunks["boundaries"]
    ):
        text, start, boundaries = (
            chunk["text"],
            chunk["start"],
            boundary_list.values.to_numpy(),
        )
        end = len(text) if chunk["next_seam"] is None else chunk["next_seam"] - start
        piece_offsets = boundaries[
            (boundaries >= chunk["seam"] - start) & (boundaries <= end)
        ]
        ids.append(
            vocabulary.value.encode(
                [text[low:high] for low, high in pairwise(piece_offsets.tolist())]
            )
        )
    return {
        "serial": chunks["serial"],
        "doc_id": chunks["doc_id"],
        "start": chunks["start"],
        "ids": ids,
    }
