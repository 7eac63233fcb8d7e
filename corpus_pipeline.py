"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve their input columns, including extra ones. Nulls in
columns a stage does not use pass through, long texts are not truncated, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jobs import checksummed_pieces
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.line_dedup import deduplicate_chunks
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tables import corpus_version, read_corpus, load_or_compute
from shelfcast.sources.files import join_path
from shelfcast.sources.scratch import new_temp_table_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on rows with a ``lang`` label and drop texts whose best score is below 0.5.

    Null texts and texts without letters are also dropped; if there are no labeled rows, only those are dropped.
    A row's own label is neither used as a filter nor modified. Duplicate rows are all kept or all dropped.
    """
    return LanguageIdentifier.fit(docs).accepted(docs, min_score=0.5)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, drop documents with no chunks left, and recompute ``n_chars``.

    The first occurrence of each chunk is kept. Null and empty texts are unchanged. Duplicate rows are treated as a
    single document here; the next stage deduplicates them.
    """
    return deduplicate_chunks(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Texts without words form a single cluster.

    Ties are broken by the smaller text hash, and duplicate rows are reduced to one. Texts are compared after line
    deduplication, so a near-duplicate that lost lines in that stage may no longer match its original.
    """
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram, or all words, of a benchmark item.

    Texts without words are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a packed sequence.

    A null text is encoded as a single end token. Duplicate rows are packed separately, and the order of
    equal-length pieces is unspecified.
    """
    return pack_pieces(checksummed_pieces(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes a Parquet checkpoint that the next one reads.

    Args:
        work_dir: Checkpoint directory. A rerun on the same input files resumes after the last completed stage.
            Use a new directory after changing a stage or the tokenizer. If omitted, checkpoints are written to
            ``spark.checkpoint.dir`` and every run starts from the first stage.
    """
    run_dir = (
        join_path(work_dir, corpus_version(spark, sf_dir))
        if work_dir
        else new_temp_table_path(spark)
    )
    docs = read_corpus(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES, start=1):
        docs = load_or_compute(
            spark,
            join_path(run_dir, f"{number}-{name}"),
            partial(stage, spark, docs, sf_dir),
        )
    return docs
