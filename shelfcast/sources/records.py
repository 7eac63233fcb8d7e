"""Parse CSV files with headers into RFC 4180 records, using the same rules regardless of file size.

A record ends at an unquoted LF, CRLF or bare CR, which may be mixed in one file; quoted line breaks are preserved.
Empty lines, lines with only spaces and a byte order mark are skipped. Each file has its own single-line header.
Trailing fields may be missing; invalid quoting or extra fields make a record malformed.

Spark's built-in CSV reader either loses multiline records or reads each file in a single task, and it ignores invalid
quoting. This module splits every file at line boundaries instead. For each line, and then each input split, it
computes the ending quote state for both possible starting states (inside or outside a quoted field). Composing these
state transitions identifies the lines that continue a record.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.parsing import (
    CSV_FIELD,
    LENIENT_CSV_FIELD,
    OPEN_FIELD,
    split_record,
)
from shelfcast.functions.values import record
from shelfcast.operators.joins import union_all
from shelfcast.session import map_concurrently
from shelfcast.sources import files
from shelfcast.sources.scratch import measured

BROKEN_QUOTING = "broken_quoting"
EXTRA_FIELDS = "surplus_fields"

# Number of bytes sampled from the start of a file to detect its dominant line terminator.
FILE_HEAD_BYTES = 16 * 1024

_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class QuotingRules:
    """CSV quoting rules. With ``bare_quotes``, a quote inside an unquoted field is literal, as in ``12" pan``."""

    bare_quotes: bool = False

    @property
    def field(self) -> str:
        """Regex matching a single field."""
        return LENIENT_CSV_FIELD if self.bare_quotes else CSV_FIELD

    def is_sound(self, text: Column) -> Column:
        """Return whether ``text`` is a complete, well-formed record."""
        return text.rlike(rf"\A{self.field}(?:,{self.field})*+\z")

    def effects(self, line: Column) -> dict[str, Column]:
        """Return whether a line ends in a quoted field when starting outside (``opens``) or inside (``stays``) one."""
        quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
        may_change_state = quote_count > 0 if self.bare_quotes else quote_count % 2 == 1
        return {
            "opens": may_change_state
            & line.rlike(rf"\A(?:{self.field},)*+{OPEN_FIELD}\z"),
            "stays": ~(may_change_state & self.is_sound(F.concat(F.lit('"'), line))),
        }


@dataclass(frozen=True)
class CsvRecords:
    """CSV ``files`` that share a ``header``. ``rows`` holds each raw data ``record`` and its source ``file``."""

    header: list[str]
    files: list[str]
    rows: DataFrame
    quoting: QuotingRules

    def fields(self, empty_as_null: bool = False) -> Column:
        """Parse a record into unquoted fields, or null if it is malformed.

        With ``empty_as_null``, empty fields become null and only a quoted ``""`` remains an empty string.
        """
        return split_record(
            F.col("record"), max(len(self.header), 1), self.quoting.field, empty_as_null
        )

    def fault(self) -> Column:
        """Return the error code for a record whose ``fields`` are null."""
        return F.when(self.quoting.is_sound(F.col("record")), EXTRA_FIELDS).otherwise(
            BROKEN_QUOTING
        )

    def sound_fields(self, empty_as_null: bool = False) -> DataFrame:
        """Parse every record into ``fields``. A malformed record fails the job with an error naming the file."""
        error_message = F.concat(
            F.lit("Cannot read "), "file", F.lit(": "), self.fault()
        )
        # Wrapping the check in a generator runs it once per record, regardless of column pruning or later filters.
        validated_fields = F.explode(
            F.array(
                F.coalesce(self.fields(empty_as_null), F.raise_error(error_message))
            )
        )
        return self.rows.select(validated_fields.alias("fields"))


def read_csv_records(
    spark: SparkSession, path: str, quoting: QuotingRules = QuotingRules()
) -> list[CsvRecords]:
    """Read records from a file or directory, grouped by header. All-blank input yields one group with an empty header.

    Files that share the first file's header and have no multiline records are read without a shuffle.
    """
    lines_df = (
        spark.read.text(path)
        .select(*_file_split_columns(), F.col("value").alias("line"))
        .filter(_is_non_blank_line())
    )
    first_header = (lines_df.select("line").first() or [""])[0]
    matches_header = F.col("line") == first_header
    use_fast_path = (
        F.min_by("opens_as_usual", "split")
        & (F.sum("headers") == 1)
        & ~F.bool_or("spans_lines")
    )
    # Collecting one row per file is safe: the driver already holds that much to plan the scan.
    file_stats = (
        lines_df.withColumn("place", F.monotonically_increasing_id())
        .groupBy("file", "split")
        .agg(
            F.min_by(matches_header, "place").alias("opens_as_usual"),
            F.count_if(matches_header).alias("headers"),
            F.bool_or(quoting.effects(F.col("line"))["opens"]).alias("spans_lines"),
        )
        .groupBy("file")
        .agg(use_fast_path.alias("simple"))
        .collect()
    )
    headers = {row.file: first_header for row in file_stats}
    slow_path_files = [row.file for row in file_stats if not row.simple]
    records_df = lines_df.filter(
        ~F.col("file").isin(slow_path_files) & ~matches_header
    ).select("file", F.col("line").alias("record"))
    if slow_path_files:
        slow_path_headers, assembled_df = _assemble_records(
            _read_lines_with_terminators(spark, path, slow_path_files), quoting
        )
        headers, records_df = headers | slow_path_headers, records_df.union(
            assembled_df
        )

    files_by_header = defaultdict(list)
    for file, header in sorted(headers.items()) or [(path, "")]:
        files_by_header[
            tuple(next(csv.reader([header[: csv.field_size_limit()]])))
        ].append(file)
    return [
        CsvRecords(
            list(header),
            paths,
            (
                records_df.filter(F.col("file").isin(paths))
                if len(files_by_header) > 1
                else records_df
            ),
            quoting,
        )
        for header, paths in files_by_header.items()
    ]


def get_field_by_name(name: str, header: Sequence[str]) -> Column:
    """Return the named column's string value from ``fields``, or null if it is not in the header."""
    return (
        F.get("fields", header.index(name))
        if name in header
        else F.lit(None).cast("string")
    )


def _read_lines_with_terminators(
    spark: SparkSession, path: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read each ``line`` with its CR or LF terminator as ``end``. A CRLF yields the line followed by an empty one.

    Spark drops the separator it splits on, so the reader is given one of the two and the other is split on here. Both
    choices produce the same lines; using the file's dominant separator keeps the intermediate strings short.
    """

    def detect_line_sep(file: str) -> str:
        head = files.read_file_head(spark, unquote(file), FILE_HEAD_BYTES)
        return "\r" if head.count(b"\r") > 2 * head.count(b"\n") else "\n"

    def read_lines(line_sep: str) -> DataFrame:
        other_sep = "\r\n".replace(line_sep, "")
        part = F.col("part")
        matching_files = [file for file in file_paths if sep_by_file[file] == line_sep]
        text_df = spark.read.text(path, lineSep=line_sep).filter(
            F.col(_FILE_PATH_COLUMN).isin(matching_files)
        )
        parts = F.explode(
            F.split(
                F.replace("value", F.lit(other_sep), F.lit(other_sep + line_sep)),
                line_sep,
            )
        )
        return text_df.select(*_file_split_columns(), parts.alias("part")).select(
            "file",
            "split",
            F.monotonically_increasing_id().alias("place"),
            F.replace(part, F.lit(other_sep)).alias("line"),
            F.when(part.endswith(other_sep), other_sep)
            .otherwise(line_sep)
            .alias("end"),
        )

    sep_by_file = dict(
        zip(file_paths, map_concurrently(spark, detect_line_sep, file_paths))
    )
    return union_all(
        [read_lines(line_sep) for line_sep in sorted(set(sep_by_file.values()))]
    )


def _assemble_records(
    lines_df: DataFrame, quoting: QuotingRules
) -> tuple[dict[str, str], DataFrame]:
    """Assemble lines into records. Return each file's header line, and each data ``record`` with its ``file``."""
    lines_df = lines_df.withColumns(quoting.effects(F.col("line")))
    split_window = Window.partitionBy("file", "split").orderBy("place")
    starts_open = F.col("starts_open")
    is_header = (
        F.col("has_header")
        & _is_non_blank_line()
        & (F.count_if(_is_non_blank_line()).over(split_window) == 1)
    )
    # The window needs this shuffle anyway. Without the hint, Spark may broadcast all the lines through the driver.
    contexts_df = _compute_split_contexts(lines_df).hint("shuffle_hash")
    lines_df = lines_df.join(contexts_df, ["file", "split"]).withColumn(
        "is_header", is_header
    )
    lines_df = _propagate_quote_state(
        lines_df, split_window, F.col("split_starts_open")
    )

    # Validate each line first, since an unbalanced quote would merge the rest of the file into one record.
    is_multiline = starts_open | F.col("ends_open")
    balanced_line = F.concat_ws(
        "", F.when(starts_open, '"'), "line", F.when(F.col("ends_open"), '"')
    )
    span_id = F.col("spans_before") + F.count_if(~starts_open & F.col("opens")).over(
        split_window
    )
    lines_df = measured(
        lines_df.select(
            *("file", "split", "place", "is_header"),
            F.concat_ws("", "line", F.when(F.col("ends_open"), F.col("end"))).alias(
                "line"
            ),
            F.when(is_multiline, span_id).alias("span"),
            (
                is_multiline
                & (F.col("never_closes") | ~quoting.is_sound(balanced_line))
            ).alias("stray"),
        )
    )
    header = F.max(F.when(F.col("is_header"), F.col("line"))).alias("header")
    file_stats = (
        lines_df.filter("is_header OR stray")
        .groupBy("file")
        .agg(header, F.max("stray").alias("broken"))
        .collect()
    )
    is_malformed = F.col("file").isin([row.file for row in file_stats if row.broken])
    valid_df = lines_df.filter(~is_malformed)
    error_markers_df = lines_df.filter(is_malformed & F.col("is_header")).select(
        "file", F.lit('"')
    )

    single_line_df = valid_df.filter(
        F.col("span").isNull() & _is_non_blank_line()
    ).select("file", "line", "is_header")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))
    multiline_df = (
        valid_df.filter(F.col("span").isNotNull())
        .groupBy("file", "span")
        .agg(F.array_join(sorted_lines["line"], ""), F.max("is_header"))
        .drop("span")
    )
    records_df = (
        single_line_df.union(multiline_df)
        .filter("NOT is_header")
        .select("file", F.col("line").alias("record"))
    )
    return {row.file: row.header for row in file_stats}, records_df.union(
        error_markers_df
    )


def _compute_split_contexts(lines_df: DataFrame) -> DataFrame:
    """Compute each input split's file-level context, such as its initial quote state and whether it has the header."""

    def fold_transitions(starts_open: bool) -> Column:
        def apply_transition(state: Column, line: Column) -> Column:
            span_count = state["spans"] + (~state["open"] & line["opens"]).cast("int")
            return record(
                open=F.when(state["open"], line["stays"]).otherwise(line["opens"]),
                spans=span_count,
            )

        return F.aggregate(
            "changes", record(open=starts_open, spans=0), apply_transition
        )

    transition = F.when(
        F.col("opens") | ~F.col("stays"), F.struct("place", "opens", "stays")
    )
    splits_df = (
        lines_df.groupBy("file", "split")
        .agg(
            F.sort_array(F.collect_list(transition)).alias("changes"),
            F.bool_or(_is_non_blank_line()).alias("filled"),
        )
        .withColumns(
            {
                "from_outside": fold_transitions(False),
                "from_inside": fold_transitions(True),
            }
        )
        .withColumns(
            {"opens": F.col("from_outside.open"), "stays": F.col("from_inside.open")}
        )
    )
    file_window = Window.partitionBy("file")
    span_count = F.when(F.col("starts_open"), F.col("from_inside.spans")).otherwise(
        F.col("from_outside.spans")
    )
    return _propagate_quote_state(
        splits_df, file_window.orderBy("split"), F.lit(False)
    ).select(
        "file",
        "split",
        F.col("starts_open").alias("split_starts_open"),
        (F.sum(span_count).over(file_window.orderBy("split")) - span_count).alias(
            "spans_before"
        ),
        F.max_by("ends_open", "split").over(file_window).alias("never_closes"),
        F.min(F.when(F.col("filled"), F.col("split")))
        .over(file_window)
        .eqNullSafe(F.col("split"))
        .alias("has_header"),
    )


def _propagate_quote_state(
    df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``starts_open`` and ``ends_open`` to lines or splits that have ``opens`` and ``stays``.

    Each row preserves the quote state, toggles it or resets it to a fixed value. The current state is therefore the
    value of the last reset combined with the parity of the toggles since.
    """
    opens = F.col("opens")
    stays = F.col("stays")
    toggle_count = F.col("flips_so_far")
    toggle = (opens & ~stays).cast("int")
    reset_offset = F.when(opens == stays, opens.cast("int") - toggle_count)
    last_reset_offset = F.last(reset_offset, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    state = (
        F.coalesce(last_reset_offset, initial_state.cast("int")) + toggle_count - toggle
    )
    return (
        df.withColumn("flips_so_far", F.sum(toggle).over(window))
        .withColumn("starts_open", state % 2 == 1)
        .withColumn("ends_open", F.when(F.col("starts_open"), stays).otherwise(opens))
    )


def _file_split_columns() -> list[Column]:
    return [
        F.col(_FILE_PATH_COLUMN).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    ]


def _is_non_blank_line() -> Column:
    return F.ltrim("line") != ""
