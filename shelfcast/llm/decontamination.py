"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items both keep the minimum k-gram fingerprint of every window. Identical windows select the
same fingerprint, so a join on fingerprints finds every shared window. Each hit is then extended word by word in both
directions, which removes false positives and makes the result exact.

Each fingerprint carries a few words of context, so the join never shuffles full documents. A fixed-size bitmap filter
drops most fingerprints that are absent from the benchmark; a larger benchmark only raises its false positive rate.

Common phrases, such as "which of the following is the", would join every document to every item containing them. To
limit this fan-out, items with the same context around a fingerprint are merged into one *excerpt*, and a hot
fingerprint that still has many excerpts is split, on both sides, by the windows that selected it. Each fingerprint
then matches only a few excerpts. A hit carries only the hash of its excerpt's item list, and documents with the same
item lists form one *class*.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hashing import Minimizers, combine_hashes, minimizers
from shelfcast.llm.ranges import row_indices
from shelfcast.llm.tables import (
    document_key,
    select_id_and_text,
    keyed_rows,
    stored,
    text_hash,
)
from shelfcast.llm.tasks import Columns, map_chunks, repartition_if_small
from shelfcast.llm.texts import ALPHANUMERIC, Texts, Words
from shelfcast.operators.joins import join_dimension

# The bitmap filter has 2 ** 26 bits (8 MiB).
BITMAP_FILTER_BITS = 26

_FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint: long, position: long, before: string, after: string>>"


@dataclass(frozen=True)
class WinnowingSettings:
    """Settings for finding every shared run of ``window`` words using fingerprints of ``gram`` words.

    Fingerprints with more than ``max_excerpts`` excerpts are split. This affects performance only, not the words or
    items matched.
    """

    window: int = 10
    gram: int = 6
    max_excerpts: int = 8

    def __post_init__(self) -> None:
        if min(self.window, self.gram) < 1:
            raise ValueError("The window and the gram need at least one word.")

    def select(self, words: Words, hashes: np.ndarray, window: int) -> Minimizers:
        """Select fingerprints for the given window size, which is less than ``self.window`` for short items."""
        selected = minimizers(hashes, words.offsets, min(self.gram, window), window)
        return selected._replace(key=combine_hashes(selected.key, np.uint64(window)))


class SearchResult(NamedTuple):
    """The ``scanned`` documents, their extended ``hits`` on excerpts, and the excerpt-to-item mapping ``sources``."""

    scanned: DataFrame
    hits: DataFrame
    sources: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Flag every document word inside a window shared with a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than the
    window size is treated as one window. Null or empty text has no words, on either side. An item without an id flags
    words but is not listed, and items that share an id are listed once. Each row is searched in full and
    independently, regardless of its id or any duplicates. Other columns are neither read nor returned. An empty
    benchmark flags nothing; an empty ``docs`` returns no rows.

    Returns:
        Per input row: ``doc_id``, ``n_words``, ``n_hit`` (flagged words), ``spans`` (the extended hits as sorted word
        ranges, which may overlap), ``item_ids`` (as sorted strings), their count ``n_items``, ``items_sha256`` (of
        the comma-separated ids) and ``contaminated``.
    """
    scanned, hits, sources = _search(docs, benchmark, winnowing)
    item_lists = sources.groupBy("excerpt").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    item_lists = stored(item_lists.withColumn("item_list", _content_hash("item_ids")))
    attributed_hits = join_dimension(
        hits.select("serial", "start", "stop", "excerpt"),
        item_lists.drop("item_ids"),
        "excerpt",
    )
    doc_matches = attributed_hits.groupBy("serial").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.sort_array(F.collect_set("item_list")).alias("item_lists"),
    )
    doc_matches = stored(
        doc_matches.withColumn("item_class", _content_hash("item_lists"))
    )
    doc_matches = join_dimension(
        doc_matches.drop("item_lists"),
        _merge_item_lists(doc_matches, item_lists),
        "item_class",
    )
    spans = F.coalesce("spans", F.array())
    return scanned.join(doc_matches, "serial", "left").select(
        "doc_id",
        "n_words",
        _union_length(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, preserving all columns."""
    hits = _search(docs, benchmark, winnowing).hits
    return (
        keyed_rows(docs)
        .join(stored(hits.select("document").distinct()), "document", "left_anti")
        .select("row.*")
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, winnowing: WinnowingSettings
) -> SearchResult:
    """Assign each document a unique ``serial``, count its words, and find hits that span at least a full window."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = map_chunks(
        items,
        partial(_winnow_items, winnowing),
        f"item_id string, window int, {_FINGERPRINTS_SCHEMA}",
    )
    item_fingerprints = stored(
        items.select("item_id", "window", F.inline("prints"))
        .drop("position")
        .distinct()
    )
    excerpt_counts = (
        _excerpts(item_fingerprints)
        .groupBy("fingerprint", F.col("window").alias("split_by"))
        .count()
    )
    hot_keys = stored(
        excerpt_counts.filter(F.col("count") > winnowing.max_excerpts).drop("count")
    )
    windows = item_fingerprints.agg(F.collect_set("window")).first()[0] or [
        winnowing.window
    ]
    bitmap_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints)
    )

    scanned = map_chunks(
        repartition_if_small(select_id_and_text(docs, variant=text_hash())),
        partial(_winnow_documents, winnowing, windows, bitmap_filter),
        f"doc_id long, variant long, n_words long, {_FINGERPRINTS_SCHEMA}",
    )
    scanned = stored(scanned.withColumn("serial", F.monotonically_increasing_id()))
    doc_fingerprints = scanned.select(
        "serial", document_key(F.col("variant")).alias("document"), F.inline("prints")
    )
    if not hot_keys.isEmpty():
        doc_fingerprints = _split_hot_fingerprints(doc_fingerprints, hot_keys)
        item_fingerprints = stored(_split_hot_fingerprints(item_fingerprints, hot_keys))
    hits = join_dimension(
        doc_fingerprints,
        _excerpts(item_fingerprints),
        "fingerprint",
        "_item",
        how="inner",
    )

    # Both match lengths include the first word of the k-gram.
    forward_length = _common_prefix_length(
        F.split("after", " "), F.split("after_item", " ")
    )
    backward_length = _common_prefix_length(
        F.reverse(F.split("before", " ")), F.reverse(F.split("before_item", " "))
    )
    extended_hits = hits.withColumns(
        {
            "start": F.col("position") + 1 - backward_length,
            "stop": F.col("position") + forward_length,
        }
    )
    verified_hits = extended_hits.filter(
        F.col("stop") - F.col("start") >= F.col("window")
    )
    return SearchResult(
        scanned, verified_hits, item_fingerprints.select(_excerpt_key(), "item_id")
    )


def _merge_item_lists(doc_matches: DataFrame, item_lists: DataFrame) -> DataFrame:
    """Merge item lists once per class of documents that matched the same lists."""
    classes = doc_matches.select(
        "item_class", F.explode("item_lists").alias("item_list")
    ).distinct()
    class_items = join_dimension(
        classes,
        stored(item_lists.drop("excerpt").dropDuplicates(["item_list"])),
        "item_list",
    )
    merged_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
    summary_columns = {
        "n_items": F.size("item_ids").cast("long"),
        "items_sha256": F.sha2(F.array_join("item_ids", ","), 256),
    }
    return stored(
        class_items.groupBy("item_class")
        .agg(merged_ids.alias("item_ids"))
        .withColumns(summary_columns)
    )


def _content_hash(column: str) -> Column:
    return F.sha2(F.to_json(column), 256)


def _excerpt_key() -> Column:
    return F.concat_ws("|", "window", "before", "after").alias("excerpt")


def _excerpts(item_fingerprints: DataFrame) -> DataFrame:
    return item_fingerprints.drop("item_id").distinct().select("*", _excerpt_key())


def _split_hot_fingerprints(prints: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replace each hot fingerprint with one fingerprint per window of ``split_by`` words that selected it."""
    before = F.split("before", " ")
    after = F.split("after", " ")
    window = F.col("split_by")

    def fingerprint_window(prefix_length: Column) -> Column:
        prefix = F.slice(before, -prefix_length, prefix_length)
        suffix = F.slice(after, 1, window + 1 - prefix_length)
        return F.struct(
            F.xxhash64("fingerprint", prefix, suffix).alias("fingerprint"),
            F.array_join(prefix, " ").alias("before"),
            F.array_join(suffix, " ").alias("after"),
        )

    fields = ("fingerprint", "before", "after")
    min_prefix_length = window + 1 - F.size(after)
    prefix_lengths = F.filter(
        F.sequence(F.lit(1), window),
        lambda length: length.between(min_prefix_length, F.size(before)),
    )
    split_fingerprints = F.when(window.isNull(), F.array(F.struct(*fields))).otherwise(
        F.transform(prefix_lengths, fingerprint_window)
    )
    return join_dimension(prints, hot_keys, "fingerprint").select(
        *prints.drop(*fields).columns, F.inline(split_fingerprints)
    )


def _build_bitmap_filter(prints: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the fingerprints' leading bits, packed into 64-bit integers."""
    bit_indices = prints.select(
        F.shiftrightunsigned("fingerprint", 64 - BITMAP_FILTER_BITS).alias("slot")
    )
    packed_bits = (
        bit_indices.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**BITMAP_FILTER_BITS // 64, np.int64)
    bitmap[packed_bits[0].to_numpy()] = packed_bits[1].to_numpy()
    return bitmap.view(np.uint64)


def _winnow_items(winnowing: WinnowingSettings, items: pa.RecordBatch) -> Columns:
    words = Texts.of(items["text"]).lower().words(ALPHANUMERIC)
    hashes = words.hashes()
    windows = np.clip(np.diff(words.offsets), 1, winnowing.window)
    parts = []
    for window in np.unique(windows).tolist():
        selected = winnowing.select(words, hashes, window)
        parts.append(
            selected.only(
                windows[row_indices(words.offsets, selected.anchor)] == window
            )
        )
    return {
        "item_id": items["item_id"],
        "window": windows,
        "prints": _build_fingerprint_lists(words, parts),
    }


def _winnow_documents(
    winnowing: WinnowingSettings,
    windows: list[int],
    sieve: Broadcast,
    docs: pa.RecordBatch,
) -> Columns:
    words = Texts.of(docs["text"]).lower().words(ALPHANUMERIC)
    hashes, parts = words.hashes(), []
    for window in windows:
        selected = winnowing.select(words, hashes, window)
        bit_indices = selected.key >> (64 - BITMAP_FILTER_BITS)
        parts.append(
            selected.only(
                (sieve.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            )
        )
    return {
        "doc_id": docs["doc_id"],
        "variant": docs["variant"],
        "n_words": np.diff(words.offsets),
        "prints": _build_fingerprint_lists(words, parts),
    }


def _build_fingerprint_lists(words: Words, parts: list[Minimizers]) -> pa.Array:
    """List each text's fingerprints with context. ``before`` and ``after`` both include the k-gram's first word."""
    selected = Minimizers(*map(np.concatenate, zip(*parts)))
    selected = selected.only(np.argsort(selected.anchor))
    fingerprints = pa.StructArray.from_arrays(
        [
            selected.key.view(np.int64),
            selected.anchor
            - words.offsets[row_indices(words.offsets, selected.anchor)],
            words.phrases(selected.start, selected.anchor + 1)
            .to_arrow()
            .view(pa.large_string()),
            words.phrases(selected.anchor, selected.stop)
            .to_arrow()
            .view(pa.large_string()),
        ],
        ["fingerprint", "position", "before", "after"],
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(selected.anchor, words.offsets), fingerprints
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _union_length(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        total = acc["total"] + max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_stop.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("total"), zero.alias("reach")), merge_span
    )["total"]
