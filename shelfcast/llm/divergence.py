"""Audit how term distributions differ between the sources of a language, using exact integer arithmetic.

Each text shard sorts pointers to its word starts. A run of equal words then gives a term's occurrence and document
counts per source, and only these counts are shuffled.

All terms absent from a source have the same smoothed probability, the source's *floor*. Zero counts are therefore never
materialized: the divergence of two sources is first computed with every term at the floor, then corrected for the terms
that occur in either source.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import exact, or_zero
from shelfcast.llm.pointer_sort import sort_words
from shelfcast.llm.ranges import run_start_mask, row_indices, row_sums
from shelfcast.llm.tables import stored
from shelfcast.llm.tasks import (
    Columns,
    chunks,
    map_batches,
    map_cogroups,
    repartition_if_small,
)
from shelfcast.llm.texts import Texts, byte_class
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.ranking import select_top_n

# ASCII letters and all non-ASCII characters.
LETTERS = byte_class(string.ascii_letters.encode() + bytes(range(0x80, 0x100)))
_NON_LETTER_PATTERN = re.compile(rb"[^A-Za-z\x80-\xff]")

# Fixed-point scale for probabilities. Their squares and sums of squares fit in 64 bits.
SCALE = 10**9

SHARD_BYTES = 4 * 1024 * 1024

GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class AuditSettings:
    """Term selection and task sizing for the source audit.

    Attributes:
        min_documents: Minimum document frequency for a term to be included in a language's vocabulary.
        top_terms: Number of overused terms to report per source.
        tile_sources: Approximate number of sources per tile; a task compares two tiles. Does not affect results.
        slice_terms: Approximate number of terms that a task compares them on. Does not affect results.
    """

    min_documents: int = 3
    top_terms: int = 200
    tile_sources: int = 64
    slice_terms: int = 8_192


def count_terms(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Count occurrences (``count``) and ``documents`` for each observed ``lang``, ``source`` and ``term``.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text, language or source
    is treated as the empty string. A shard holds about ``shard_bytes`` from one or more texts; its size does not
    affect the counts.
    """
    texts = _as_strings(docs, *GROUP_COLUMNS, "text")
    schema = "term string, lang string, source string, count long, documents long"
    shard_counts = map_batches(
        repartition_if_small(texts), partial(_count_batches, shard_bytes), schema
    )
    # Repartition first to skip map-side aggregation, which gains little because the shards are already aggregated.
    grouped = shard_counts.repartition("term", *GROUP_COLUMNS).groupBy(
        "term", *GROUP_COLUMNS
    )
    return grouped.agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )


def audit_sources(docs: DataFrame, audit: AuditSettings = AuditSettings()) -> DataFrame:
    """Compute pairwise divergence between the sources of each language and list each source's overused terms.

    Given a vocabulary of V terms, a term with ``count`` of a source's N occurrences has the smoothed probability
    ``p = 1 + SCALE * (count + 1) // (N + V)``, and likewise in the language as a whole. Its divergence from a
    probability ``q`` is the chi-squared term ``(p - q) ** 2 // q``.

    Only ``text``, ``lang`` and ``source`` are read, as in :func:`count_terms`. Every row counts as a document,
    including duplicates, and its full text is used. Sources without terms are also compared; with an empty vocabulary
    every divergence is 0. Empty input returns no rows.

    Returns:
        Rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is ``pair``, the items
        are the language's other sources, with the divergence from each summed over the vocabulary. Where it is
        ``term``, they are terms that occur in the source with a higher probability than in the language overall, with
        their divergence from it. Ranks start at 1 for the highest value per source and part; ties are broken by the
        byte order of ``item``.
    """
    vocab_counts = stored(
        _filter_frequent_terms(count_terms(docs), audit.min_documents)
    )
    group_stats = stored(_compute_group_stats(docs, vocab_counts))
    stats_by_name = group_stats.withColumn("name", F.struct(*GROUP_COLUMNS)).drop(
        *GROUP_COLUMNS
    )
    counts_with_stats = join_dimension(
        vocab_counts.withColumn("name", F.struct(*GROUP_COLUMNS)),
        stats_by_name,
        "name",
        how="inner",
    )
    term_probs = counts_with_stats.withColumn("p", _share(F.col("count"), "total"))
    pairs = _compute_pairwise_divergence(term_probs, group_stats, audit).withColumn(
        "part", F.lit("pair")
    )
    terms = _overused_terms(term_probs, audit.top_terms).withColumn(
        "part", F.lit("term")
    )
    report = join_dimension(
        stored(pairs.unionByName(terms)),
        group_stats.select("group", *GROUP_COLUMNS),
        "group",
    )
    return report.select(*GROUP_COLUMNS, "part", "item", "value", "rank")


def _as_strings(docs: DataFrame, *names: str) -> DataFrame:
    return docs.select(
        [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in names
        ]
    )


def _count_batches(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        is_long = pc.binary_length(batch["text"]).to_numpy() > shard_bytes
        yield from (
            _count_long_text(batch.slice(row, 1), shard_bytes)
            for row in np.flatnonzero(is_long)
        )
        # Sort so that each shard has few groups and each group's pointers are contiguous within a run of equal words.
        group_order = pc.sort_indices(
            batch, [(name, "ascending") for name in GROUP_COLUMNS]
        ).to_numpy()
        yield from map(
            _count_shard,
            chunks(batch.take(group_order[~is_long[group_order]]), "text", shard_bytes),
        )


def _count_long_text(doc: pa.RecordBatch, shard_bytes: int) -> Columns:
    """Count the terms of a long text in shards split at word boundaries, treating it as a single document."""
    data, start, accumulated = Texts.of(doc["text"]).data, 0, []
    while start < len(data):
        delimiter = _NON_LETTER_PATTERN.search(data.data, start + shard_bytes)
        stop = delimiter.start() if delimiter else len(data)
        shard = doc.drop_columns("text").append_column(
            "text", Texts(data, np.array([start, stop])).to_arrow()
        )
        combined = pa.concat_tables([*accumulated, pa.table(_count_shard(shard))])
        totals = combined.group_by(
            ["term", *GROUP_COLUMNS], use_threads=False
        ).aggregate([("count", "sum"), ("documents", "max")])
        accumulated, start = [
            totals.rename_columns({"count_sum": "count", "documents_max": "documents"})
        ], stop
    return {
        name: accumulated[0][name].combine_chunks()
        for name in accumulated[0].schema.names
    }


def _count_shard(docs: pa.RecordBatch) -> Columns:
    words = Texts.of(docs["text"]).lower().words(LETTERS)
    order, is_term_start = sort_words(words)
    lang, source = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_COLUMNS
    )
    doc_indices = row_indices(words.offsets)[order]
    is_run_start = is_term_start | run_start_mask(
        np.cumsum(run_start_mask(lang) | run_start_mask(source))[doc_indices]
    )
    run_offsets = np.append(np.flatnonzero(is_run_start), len(order))
    first_words = order[run_offsets[:-1]]
    first_rows = doc_indices[run_offsets[:-1]]
    return {
        "term": Texts.cut(
            words.data, words.starts[first_words], words.stops[first_words]
        )
        .to_arrow()
        .view(pa.large_string()),
        **{name: docs[name].take(first_rows) for name in GROUP_COLUMNS},
        "count": np.diff(run_offsets),
        "documents": row_sums(is_run_start | run_start_mask(doc_indices), run_offsets),
    }


def _filter_frequent_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """Filter terms by document frequency and add language totals. ``stands_for`` flags exactly one source per term."""
    term_window = Window.partitionBy("term", "lang").orderBy("source")
    all_sources = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = counts.withColumns(
        {
            "lang_count": F.sum("count").over(all_sources),
            "documents": F.sum("documents").over(all_sources),
            "stands_for": F.row_number().over(term_window) == 1,
        }
    )
    return with_totals.filter(F.col("documents") >= min_documents).drop("documents")


def _compute_group_stats(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Return an id (``group``), the ``total`` occurrences and language-level stats for each language and source."""
    totals = (
        _as_strings(docs, *GROUP_COLUMNS)
        .unionByName(kept, allowMissingColumns=True)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            or_zero(F.sum("count")).alias("total"),
            F.count_if("stands_for").alias("terms"),
        )
    )
    lang_window = Window.partitionBy("lang")
    return totals.withColumns(
        {
            "lang_total": F.sum("total").over(lang_window),
            "terms": F.sum("terms").over(lang_window),
            "member": F.row_number().over(lang_window.orderBy("source")) - 1,
            "members": F.count("*").over(lang_window),
        }
    ).withColumn("group", F.monotonically_increasing_id())


def _overused_terms(term_probs: DataFrame, limit: int) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    with_lang_probs = term_probs.withColumn(
        "q", _share(F.col("lang_count"), "lang_total")
    )
    # Use explode because a filter would be pushed below the projection and recompute both probabilities.
    value = F.explode(F.when(p > q, F.array(_integer_divide((p - q) * (p - q), q))))
    scored = with_lang_probs.select(
        "group", F.col("term").alias("item"), value.alias("value")
    )
    return select_top_n(scored, [-F.col("value"), "item"], limit, "rank", by=["group"])


def _compute_pairwise_divergence(
    term_probs: DataFrame, group_stats: DataFrame, audit: AuditSettings
) -> DataFrame:
    """Sum divergences over *cells*, each covering two tiles of a language's sources and one slice of its terms."""
    n_tiles = F.ceil(F.col("members") / audit.tile_sources).cast("int")
    n_slices = (F.floor(F.col("terms") / audit.slice_terms) + 1).cast("int")
    tile = F.col("member") % n_tiles

    def replicate_to_cells(
        df: DataFrame, term_slice: Column, *columns: Column | str
    ) -> DataFrame:
        sliced = df.filter(F.col("members") > 1).withColumn("slice", term_slice)
        replicated = sliced.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
        )
        low = F.least(tile, "other").alias("low")
        high = F.greatest(tile, "other").alias("high")
        return replicated.select(
            F.struct("slice", low, high, "lang").alias("cell"), *columns
        )

    floor = F.coalesce(_share(F.lit(0), "total"), F.lit(1)).alias("floor")
    all_slices = F.explode(F.sequence(F.lit(0), n_slices - 1))
    cell_sources = replicate_to_cells(
        group_stats, all_slices, "group", "source", tile.alias("tile"), "terms", floor
    )
    cell_probs = replicate_to_cells(
        term_probs,
        F.pmod(F.hash("term"), n_slices),
        F.col("group").alias("user"),
        "term",
        "p",
    )
    partial_sums = map_cogroups(
        cell_sources,
        cell_probs,
        "cell",
        _compare_cell,
        "group long, item string, value long",
    )
    rank_window = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    totals = partial_sums.groupBy("group", "item").agg(F.sum("value").alias("value"))
    return totals.withColumn("rank", F.row_number().over(rank_window))


def _compare_cell(sources: pa.Table, uses: pa.Table) -> Columns:
    """Compute a cell's correction to each pair's baseline (all-floor) divergence. Slice 0 also adds the baseline."""
    cell = sources["cell"][0].as_py()
    tile = sources["tile"].to_numpy()
    floors = sources["floor"].to_numpy()
    pair_mask = (
        ~np.eye(len(tile), dtype=bool)
        if cell["low"] == cell["high"]
        else tile[:, None] != tile
    )
    terms = pc.unique(uses["term"])
    probs = np.tile(floors, (len(terms), 1))
    indices = pc.index_in(uses["term"], terms), pc.index_in(
        uses["user"], sources["group"]
    )
    probs[tuple(index.to_numpy() for index in indices)] = uses["p"].to_numpy()

    baseline = _divergence(floors[:, None], floors)
    sums = baseline * (sources["terms"][0].as_py() if cell["slice"] == 0 else 0)
    for source_idx, others in enumerate(pair_mask):
        observed_probs = probs[probs[:, source_idx] > floors[source_idx]]
        p = observed_probs[:, [source_idx]]
        q = observed_probs[:, others]
        sums[source_idx, others] += (
            _divergence(p, q) - baseline[source_idx, others]
        ).sum(axis=0)
        # Avoid double counting: if the other source also has the term, its own iteration adds this direction.
        sums[others, source_idx] += (
            _divergence(q, p) - baseline[others, source_idx]
        ).sum(axis=0, where=q == floors[others])
    source_idx, other_idx = np.nonzero(pair_mask)
    return {
        "group": sources["group"].take(source_idx),
        "item": sources["source"].take(other_idx),
        "value": sums[pair_mask],
    }


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _share(count: Column, total_column: str) -> Column:
    """Return the smoothed fixed-point probability, or null if the vocabulary is empty.

    Decimal arithmetic is slow, so it is used only above about nine billion occurrences, where 64 bits would overflow.
    """
    divisor = F.nullifzero(F.col(total_column) + F.col("terms"))
    long_quotient, decimal_quotient = (
        _integer_divide(smoothed_count * SCALE, divisor)
        for smoothed_count in (count + 1, exact(count + 1))
    )
    return 1 + F.when(count < 2**63 // SCALE, long_quotient).otherwise(decimal_quotient)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
