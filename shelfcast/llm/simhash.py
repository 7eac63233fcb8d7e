"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before any comparison, so a million identical documents cost as much as one.
``covering`` finds the edges between fingerprints and ``connected_components`` clusters them.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.covering import find_spanning_edges
from shelfcast.llm.ranges import members, lengths_to_offsets, row_indices
from shelfcast.llm.tables import (
    document_key,
    select_id_and_text,
    keyed_rows,
    stored,
    text_hash,
)
from shelfcast.llm.tasks import Columns, map_chunks, repartition_if_small
from shelfcast.llm.texts import Texts
from shelfcast.operators.components import connected_components, map_to_roots
from shelfcast.operators.joins import join_dimension

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace and only A to Z are lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes of all the text's shingles, so a tie gives 0. A text with fewer than ``shingle``
    words forms a single shingle. A null text or one without words has fingerprint zero and is linked like any other.
    Every input row is returned, including duplicates. Null ids sort last, so ``component_id`` is null only if every
    id in the group is null. Other columns are neither read nor returned. Empty input produces no rows.

    Returns:
        One row per input row with ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` (the smallest
        id in its group).
    """
    representative_id = F.when(~F.col("leader.unnumbered"), F.col("leader.number"))
    return _with_group_representatives(docs, shingle, max_distance).select(
        "doc_id", "fingerprint", representative_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id``, then the smallest text hash, is kept. Remaining ties are broken arbitrarily.
    """
    representatives_df = _with_group_representatives(
        docs, shingle, max_distance
    ).filter(F.col("document") == F.col("leader"))
    key_counts_df = stored(representatives_df.groupBy("document").count())
    keyed_df = keyed_rows(docs)
    deduplicated_df = keyed_df.join(
        key_counts_df.filter(F.col("count") == 1), "document", "left_semi"
    )
    duplicate_keys_df = key_counts_df.filter(F.col("count") > 1)
    if not duplicate_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            stored(
                keyed_df.join(stored(duplicate_keys_df), "document", "left_semi")
            ).dropDuplicates(["document"])
        )
    return deduplicated_df.select("row.*")


def simhashes(texts: Texts, shingle: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text."""
    normalized = texts.lower().words().joined()
    words = normalized.words()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle + 1, word_counts > 0)
    text_indices = row_indices(lengths_to_offsets(shingle_counts))
    first_words = members(words.offsets[:-1], words.offsets[:-1] + shingle_counts)
    last_words = np.minimum(first_words + shingle, words.offsets[text_indices + 1]) - 1
    data = normalized.data.tobytes()
    shingles = (
        data[start:stop]
        for start, stop in zip(
            words.starts[first_words].data, words.stops[last_words].data
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_words),
    )

    # A per-text histogram of each hash byte gives the counts for all eight of its bits at once.
    majority_bits = np.empty((len(texts), 8, 8), bool)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = (
            2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
    return np.packbits(majority_bits).view("<i8")


def _compute_fingerprints(shingle: int, docs: pa.RecordBatch) -> Columns:
    fingerprints = simhashes(Texts.of(docs["text"]), shingle)
    return {
        "doc_id": docs["doc_id"],
        "variant": docs["variant"],
        "fingerprint": fingerprints,
    }


def _with_group_representatives(
    docs: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    """Return each row's ``fingerprint``, its ``document`` key and the smallest key in its group as ``leader``."""
    texts_df = repartition_if_small(select_id_and_text(docs, variant=text_hash()))
    fingerprints_df = stored(
        map_chunks(
            texts_df,
            partial(_compute_fingerprints, shingle),
            "doc_id long, variant long, fingerprint long",
        )
    )
    roots = connected_components(
        find_spanning_edges(
            stored(fingerprints_df.select("fingerprint").distinct()), max_distance
        ),
        stored,
    )
    clustered_df = stored(
        map_to_roots(
            fingerprints_df.withColumn("root", F.col("fingerprint")), "root", roots
        )
    )
    clustered_df = clustered_df.withColumn("document", document_key(F.col("variant")))
    return join_dimension(
        clustered_df,
        stored(clustered_df.groupBy("root").agg(F.min("document").alias("leader"))),
        "root",
    )
