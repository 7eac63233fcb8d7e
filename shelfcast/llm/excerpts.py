"""Partition a corpus into shards that fit in memory, colocating all occurrences of each window.

Each window selects one of its suffixes, its *anchor*, based only on content, and is grouped by that suffix's prefix.
Adjacent windows usually select the same anchor and are shuffled together as one *excerpt*. Three optimizations reduce
the work without missing any duplicates:

* A prefix that occurs once in the corpus cannot be part of a repeated window, so its excerpt is filtered out.
* Only the earliest of identical excerpts can contain a first occurrence, so they are deduplicated before the shuffle.
* A group that is still too large is split again using a longer prefix, up to the full window.

A per-shard index then identifies the first occurrence of each window. Occurrences are ordered by
``doc_id`` (nulls last), then by text hash, then by row, then by position.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.blocks import BLOCK_BYTES, BlockTable, lookup_counts
from shelfcast.llm.hashing import Minimizers, minimizers
from shelfcast.llm.ranges import (
    coverage_mask,
    run_start_mask,
    row_indices,
    batch_slices,
    runs,
)
from shelfcast.llm.tables import select_id_and_text, stored, text_hash
from shelfcast.llm.tasks import Columns, map_chunks, map_groups
from shelfcast.llm.texts import Texts
from shelfcast.operators.joins import join_dimension, union_all

# Average shard size as a fraction of the maximum group size. Leaves headroom for a few large groups in one shard.
_SHARD_FILL_RATIO = 0.25
# Approximate number of sections per typical block. Blocks are winnowed in sections because text like "zzz" produces
# one excerpt per symbol.
_SECTIONS = 16
_ORIGIN_COLUMNS = ("rank", "variant", "block", "start")
_EXCERPT_SCHEMA = "key long, content binary, rank long, variant long, block long, start long, anchor int, n_windows int"


class Symbols(NamedTuple):
    """Texts as rows of symbols, with a function that maps symbol ranges back to their bytes."""

    values: np.ndarray
    offsets: np.ndarray
    spell: Callable[[np.ndarray, np.ndarray], Texts]


def byte_symbols(texts: Texts) -> Symbols:
    """Tokenize texts into one symbol per byte."""
    return Symbols(texts.data, texts.offsets, partial(Texts.cut, texts.data))


def word_symbols(texts: Texts) -> Symbols:
    """Tokenize texts into one symbol per whitespace-delimited word."""
    words = texts.words()
    return Symbols(words.hashes(), words.offsets, words.phrases)


class Shard(NamedTuple):
    """Excerpts in corpus order, each with its group key and its anchor offset in symbols."""

    texts: Texts
    keys: np.ndarray
    anchors: np.ndarray


class WindowMatches(NamedTuple):
    """Search results from all shards for one block, as ranges of window start positions."""

    notes: pa.Table

    def first(self, size: int) -> np.ndarray:
        """Return a mask of the block's symbols that start a window a shard index reported as a first occurrence."""
        return self._marked(True, size)

    def later(self, size: int) -> np.ndarray:
        """Return a mask of the block's symbols that start a duplicate of an earlier window."""
        return self._marked(False, size) & ~self.first(size)

    def _marked(self, is_first: bool, size: int) -> np.ndarray:
        row_mask = self.notes["is_first"].to_numpy() == is_first
        return coverage_mask(
            self.notes["start"].to_numpy()[row_mask],
            self.notes["stop"].to_numpy()[row_mask],
            size,
        )


@dataclass(frozen=True)
class RepeatSearch:
    """A search for the windows of ``window`` symbols that occur more than once.

    Attributes:
        index: Marks the symbols of a shard at which the first occurrence of a window starts. Returns the marks
            and where each excerpt begins among them.
        prefix: The length of the prefixes that form the first groups.
        max_group: The most distinct excerpts under one prefix. Like ``prefix`` and ``block_bytes``, it changes
            the cost and never the result.
    """

    symbols: Callable[[Texts], Symbols]
    index: Callable[[Shard, int], tuple[np.ndarray, np.ndarray]]
    window: int
    prefix: int
    max_group: int
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 1 <= self.prefix <= self.window or self.max_group < 1:
            raise ValueError(
                "The window must hold a prefix of at least one symbol, and a group one excerpt."
            )

    def rewrite(
        self,
        docs: DataFrame,
        transform: Callable[[pa.Table, WindowMatches], Columns],
        schema: str,
    ) -> DataFrame:
        """Find repeated windows, then apply ``transform`` to each block of documents and its window matches."""
        blocks = BlockTable.pack(
            select_id_and_text(docs, variant=text_hash()), self.block_bytes
        )
        counts = blocks.count(
            self._keys, bytes_per_key=(self.window - self.prefix + 2) / 2
        )
        excerpts = stored(
            blocks.revisit(counts, self._shared_excerpts, _EXCERPT_SCHEMA)
        )
        grouped = self._bounded_groups(excerpts)
        n_shards = max(
            math.ceil(grouped.count() / (self.max_group * _SHARD_FILL_RATIO)), 1
        )
        first_ranges = map_groups(
            grouped.withColumn("shard", F.pmod("key", F.lit(n_shards))),
            "shard",
            self._first_windows,
            "block long, start long, stop long",
            blocks.n_tasks,
        )
        candidate_ranges = excerpts.select(
            "block", "start", (F.col("start") + F.col("n_windows")).alias("stop")
        )
        matches = candidate_ranges.withColumn("is_first", F.lit(False)).union(
            stored(first_ranges).withColumn("is_first", F.lit(True))
        )
        return blocks.revisit(
            matches,
            lambda _, rows, block_matches: transform(
                rows, WindowMatches(block_matches)
            ),
            schema,
        )

    def _bounded_groups(self, excerpts: DataFrame) -> DataFrame:
        """Keep the earliest copy of each excerpt, lengthening prefixes until no group exceeds ``max_group``."""
        completed = []
        pending = _deduplicate_excerpts(excerpts)
        prefix = self.prefix
        while prefix < self.window:
            hot_keys = stored(
                pending.groupBy("key").count().filter(F.col("count") > self.max_group)
            )
            if hot_keys.isEmpty():
                break
            with_counts = join_dimension(pending, hot_keys, "key")
            completed.append(with_counts.filter(F.col("count").isNull()).drop("count"))
            prefix = self.window - (self.window - prefix) // 3
            oversized = with_counts.filter(F.col("count").isNotNull())
            pending = _deduplicate_excerpts(
                map_chunks(
                    oversized,
                    partial(self._cut_again, prefix),
                    _EXCERPT_SCHEMA,
                    column="content",
                )
            )
        return union_all([*completed, pending])

    def _keys(self, texts: Texts) -> np.ndarray:
        """Return the excerpt keys, keeping at most two per run of equal keys, which is enough to detect a repeat."""
        section_keys = (
            spans.key
            for _, _, spans in self._sections(self.symbols(texts), self.prefix)
        )
        return np.concatenate(
            [
                keys[(is_run_start := run_start_mask(keys)) | np.roll(is_run_start, 1)]
                for keys in section_keys
            ]
        )

    def _shared_excerpts(
        self, block_id: int, docs: pa.Table, key_counts: pa.Table
    ) -> Columns:
        symbols = self.symbols(Texts.of(docs["text"]))
        spans, n_windows = self._originals(symbols, self.prefix)
        is_shared = lookup_counts(key_counts, spans.key) > 1
        origins = {
            "rank": docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(),
            "variant": docs["variant"].to_numpy(),
            "block": np.full(len(docs), block_id),
            "start": symbols.offsets,
        }
        return self._excerpts(
            symbols, spans.only(is_shared), n_windows[is_shared], origins
        )

    def _cut_again(self, prefix: int, excerpts: pa.RecordBatch) -> Columns:
        symbols = self.symbols(Texts.of(excerpts["content"]))
        origins = {name: excerpts[name].to_numpy() for name in _ORIGIN_COLUMNS}
        return self._excerpts(symbols, *self._originals(symbols, prefix), origins)

    @property
    def _section(self) -> int:
        return math.ceil(self.block_bytes / _SECTIONS)

    def _sections(
        self, symbols: Symbols, prefix: int
    ) -> Iterator[tuple[int, np.ndarray, Minimizers]]:
        """Yield each section's start offset, symbols and excerpts. Every window starts in exactly one section."""
        for start in range(
            0, max(len(symbols.values) - self.window + 1, 1), self._section
        ):
            values = symbols.values[start : start + self._section + self.window - 1]
            offsets = np.unique(np.clip(symbols.offsets - start, 0, len(values)))
            yield start, values, minimizers(values, offsets, prefix, self.window)

    def _originals(
        self, symbols: Symbols, prefix: int
    ) -> tuple[Minimizers, np.ndarray]:
        """Return the excerpts with periodic duplicates removed, and the number of windows each represents."""
        parts = []
        for start, values, spans in self._sections(symbols, prefix):
            # A periodic duplicate's windows directly follow those of the excerpt it repeats, so count them together.
            original_indices = np.flatnonzero(~_mark_periodic_duplicates(values, spans))
            n_windows = np.add.reduceat(
                spans.stop - spans.start - self.window + 1, original_indices
            )
            *positions, key = spans.only(original_indices)
            parts.append(
                (*(start + position for position in positions), key, n_windows)
            )
        *spans, n_windows = map(np.concatenate, zip(*parts))
        return Minimizers(*spans), n_windows

    def _excerpts(
        self,
        symbols: Symbols,
        spans: Minimizers,
        n_windows: np.ndarray,
        origins: Columns,
    ) -> Columns:
        source_rows = row_indices(symbols.offsets, spans.start)
        batches = list(batch_slices(spans.stop - spans.start, self._section)) or [
            slice(0)
        ]
        contents = [
            symbols.spell(spans.start[batch], spans.stop[batch]).to_arrow()
            for batch in batches
        ]
        return {name: origins[name][source_rows] for name in _ORIGIN_COLUMNS} | {
            "key": spans.key.view(np.int64),
            "content": pa.concat_arrays(contents),
            "start": origins["start"][source_rows]
            + spans.start
            - symbols.offsets[source_rows],
            "anchor": spans.anchor - spans.start,
            "n_windows": n_windows,
        }

    def _first_windows(self, excerpts: pa.Table) -> Columns:
        excerpts = excerpts.sort_by([(name, "ascending") for name in _ORIGIN_COLUMNS])
        shard = Shard(
            Texts.of(excerpts["content"]),
            excerpts["key"].to_numpy(),
            excerpts["anchor"].to_numpy(),
        )
        is_first, offsets = self.index(shard, self.window)
        starts, stops = runs(is_first, offsets)
        source_rows = row_indices(offsets, starts)
        shift = excerpts["start"].to_numpy()[source_rows] - offsets[source_rows]
        return {
            "block": excerpts["block"].to_numpy()[source_rows],
            "start": starts + shift,
            "stop": stops + shift,
        }


def _mark_periodic_duplicates(symbols: np.ndarray, spans: Minimizers) -> np.ndarray:
    """Flag excerpts that overlap and equal the previous one. Text like "ha ha ha" produces one per period."""
    is_duplicate = ~run_start_mask(spans.key) & (spans.start < np.roll(spans.stop, 1))
    candidates = np.flatnonzero(is_duplicate)
    raw_bytes = symbols.tobytes()

    def iter_contents(indices: np.ndarray) -> Iterator[bytes]:
        starts = spans.start[indices] * symbols.itemsize
        stops = spans.stop[indices] * symbols.itemsize
        return (raw_bytes[start:stop] for start, stop in zip(starts.data, stops.data))

    is_duplicate[candidates] = np.fromiter(
        map(operator.eq, iter_contents(candidates), iter_contents(candidates - 1)),
        bool,
        len(candidates),
    )
    return is_duplicate


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*_ORIGIN_COLUMNS, "anchor")).alias("first")
    return stored(
        excerpts.groupBy("key", "content")
        .agg(first_occurrence)
        .select("key", "content", "first.*")
    )
