"""Removing repeated runs of lines, such as shared headers and footers, with built-in functions only.

A rolling hash over the hashes of the last few lines decides where a chunk ends. The decision depends on those lines
alone, so a passage is cut at the same places wherever it stands, and lines inserted above it shift nothing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import document_key, keyed_rows, stored

MIN_CHUNK_LINES = 2


@dataclass(frozen=True)
class LineChunkSettings:
    """How lines are grouped.

    Attributes:
        window: The number of lines in the rolling hash.
        divisor: A line whose rolling hash it divides ends a chunk, unless the line before does so too. Chunks
            then have at least two lines, and about ``divisor ** 2 / (divisor - 1)`` on average.
    """

    window: int = 2
    divisor: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.divisor < 2:
            raise ValueError(
                "The window must have 1 to 64 lines, and the divisor must be at least 2."
            )


def remove_repeated_chunks(
    docs: DataFrame, chunking: LineChunkSettings = LineChunkSettings()
) -> DataFrame:
    """Remove each chunk of lines whose very bytes have occurred as a chunk before.

    Before means in a document with a smaller ``doc_id``, or higher up in the same one. Only chunks with at least
    two lines that are not blank are removed. Lines end at ``\\n``. A null text stays null and has no lines; an empty
    one has one. Rows without an id come last, and rows that share an id follow the order of their text hashes.
    Repeated rows are one document and get the same result. A long text is chunked whole, within its row. Other columns
    are neither read nor returned, and an empty table gives no rows.

    Returns:
        Per row: ``doc_id``, ``n_lines``, ``n_chunks``, ``n_removed_chunks``, ``n_removed_lines`` and the ``text``
        that is left.
    """
    judged = _mark_first_occurrences(docs.select("doc_id", "text"), chunking)
    return judged.select(
        "row.doc_id",
        _count_lines("chunks").alias("n_lines"),
        F.size("chunks").cast("long").alias("n_chunks"),
        (F.size("chunks") - F.size("kept")).cast("long").alias("n_removed_chunks"),
        (_count_lines("chunks") - _count_lines("kept")).alias("n_removed_lines"),
        _deduplicated_text().alias("text"),
    )


def deduplicate_chunks(
    docs: DataFrame, chunking: LineChunkSettings = LineChunkSettings()
) -> DataFrame:
    """The documents, with all their columns, and the text that :func:`remove_repeated_chunks` leaves.

    A document that loses all its chunks goes. One that was null or empty to begin with stays.
    """
    judged = _mark_first_occurrences(docs, chunking)
    remains = (F.size("kept") > 0) | (F.size("chunks") == 0)
    # A filter would be pushed below the projection and cut each text into chunks a second time.
    return judged.select(
        F.inline(
            F.when(
                remains, F.array(F.col("row").withField("text", _deduplicated_text()))
            )
        )
    )


def line_chunks(
    text: Column, chunking: LineChunkSettings = LineChunkSettings()
) -> Column:
    """A text's chunks in order, each as its ``content``, its ``n_lines`` and whether it is ``removable``."""

    def describe(lines: Column) -> Column:
        return F.struct(
            F.array_join(lines, "\n").alias("content"),
            F.size(lines).alias("n_lines"),
            (
                F.size(F.filter(lines, lambda line: line.rlike(r"\S")))
                >= MIN_CHUNK_LINES
            ).alias("removable"),
        )

    def between(lines: Column, cuts: Column) -> Column:
        starts = F.array_prepend(cuts, 0)
        stops = F.array_append(cuts, F.size(lines))
        return F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )

    def grouped(lines: Column) -> Column:
        cuts = _evaluate_once(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda hashes: _chunk_boundaries(hashes, chunking),
        )
        return _evaluate_once(cuts, lambda places: between(lines, places))

    return F.when(
        text.isNotNull(),
        F.transform(_evaluate_once(F.split(text, "\n"), grouped), describe),
    ).otherwise(F.array())


def _mark_first_occurrences(docs: DataFrame, chunking: LineChunkSettings) -> DataFrame:
    """Each ``row`` with all its ``chunks`` and those that are ``kept``.

    Only first occurrences are sent back to their documents, so a chunk with millions of copies is reduced within
    each task and never joined on.
    """
    # The key is computed first, or the whole text would be hashed again for each of its chunks.
    keyed = docs.select(document_key().alias("document"), F.col("text").cast("string"))
    chunks = keyed.select(
        "document",
        F.posexplode(line_chunks(F.col("text"), chunking)).alias("place", "chunk"),
    )
    # The hash settles almost every comparison at once; chunks with the same hash are compared byte by byte.
    same_bytes = chunks.filter("chunk.removable").groupBy(
        F.xxhash64("chunk.content"), "chunk.content"
    )
    firsts = same_bytes.agg(F.min(F.struct("document", "place")).alias("first"))
    by_document = stored(
        firsts.groupBy("first.document").agg(
            F.collect_list("first.place").alias("firsts")
        )
    )

    rows = keyed_rows(docs).join(by_document, "document", "left")
    rows = rows.withColumn(
        "chunks", line_chunks(F.col("row.text").cast("string"), chunking)
    )
    exempt = F.array_compact(
        F.transform("chunks", lambda chunk, place: F.when(~chunk["removable"], place))
    )
    places = F.sort_array(F.concat(exempt, F.coalesce("firsts", F.array())))
    return rows.select(
        "row",
        "chunks",
        F.transform(places, lambda place: F.get("chunks", place)).alias("kept"),
    )


def _chunk_boundaries(hashes: Column, chunking: LineChunkSettings) -> Column:
    """The numbers of the lines, from 1, after which a chunk ends inside the text."""

    def divisible(line: Column) -> Column:
        window = [
            _rotate_bits(F.coalesce(F.get(hashes, line - 1 - age), F.lit(0)), age)
            for age in range(chunking.window)
        ]
        return (
            reduce(lambda left, right: left.bitwiseXOR(right), window)
            % chunking.divisor
            == 0
        )

    def ends_chunk(line: Column) -> Column:
        return (
            line.between(MIN_CHUNK_LINES, F.size(hashes) - MIN_CHUNK_LINES)
            & divisible(line)
            & ~divisible(line - 1)
        )

    return F.filter(F.sequence(F.lit(1), F.size(hashes)), ends_chunk)


def _rotate_bits(value: Column, bits: int) -> Column:
    """One term of a cyclic polynomial hash."""
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value to a name. Used directly inside a lambda, it would be computed again for every element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _count_lines(chunks: str) -> Column:
    return F.aggregate(
        chunks, F.lit(0).cast("long"), lambda total, chunk: total + chunk["n_lines"]
    )


def _deduplicated_text() -> Column:
    return F.when(F.size("kept") == F.size("chunks"), F.col("row.text")).otherwise(
        F.array_join("kept.content", "\n")
    )
