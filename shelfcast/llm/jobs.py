"""Jobs that run the corpus operators on a directory containing ``documents.parquet`` and ``benchmark.parquet``.

Each job uses the production settings and processes every document. Texts and token ids are reduced to
digests so that two runs can be compared cheaply; call the operator directly to get the full values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.byte_bpe import decode_ids, encode_texts
from shelfcast.llm.byte_dedup import remove_repeated_bytes
from shelfcast.llm.byte_ranks import Vocabulary
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.divergence import audit_sources
from shelfcast.llm.frames import frames_sha256
from shelfcast.llm.infilling import fill_in_middle, frame_documents, restore
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.language_model import InterpolatedModel
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.line_dedup import remove_repeated_chunks
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.passage_dedup import remove_repeated_passages
from shelfcast.llm.repetition import evaluate_repetition
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.tables import in_fold, read_corpus, stored
from shelfcast.llm.tokens import tokenize_to_pieces, resolve_tokenizer_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
BYTE_RANKS_FILENAME = "byte_bpe_50k.tiktoken"


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 2,048 tokens, each with ``token_ids`` and an ``ids_crc32`` checksum."""
    pieces_df = tokenize_to_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir), by_word=True
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


def best_fit_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a packed sequence and a position within it."""
    return pack_pieces(
        checksummed_pieces(read_corpus(spark, input_dir), tokenizer_dir).drop(
            "token_ids"
        )
    )


def repetition_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality filters."""
    quality_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    metrics_df = evaluate_repetition(read_corpus(spark, input_dir))
    return metrics_df.select(
        *quality_columns, "repeat_chars", "n_repeats", "longest_repeat"
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's best license match (null if none) and the names of all matched licenses."""
    scanned_df = scan_licenses(read_corpus(spark, input_dir)).withColumn(
        "best", F.get("matches", 0)
    )
    license_names = F.array_join(F.sort_array(F.array_distinct("matches.license")), ",")
    return scanned_df.select(
        "doc_id",
        "best.*",
        F.size("matches").alias("n_matches"),
        license_names.alias("licenses"),
    )


def line_chunk_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and report the lines removed per document."""
    deduped_df = remove_repeated_chunks(read_corpus(spark, input_dir))
    return deduped_df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen 100-byte spans and report the bytes removed per document."""
    return remove_repeated_bytes(read_corpus(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_identification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on the labels of two thirds of the corpus."""
    docs = read_corpus(spark, input_dir)
    is_held_out = in_fold(3, 1)
    predictions_df = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    return InterpolatedModel.fit(
        read_corpus(spark, input_dir), training=~in_fold(7, 2)
    ).scores()


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's words covered by a 10-gram from a benchmark item, and the matching items."""
    contamination_df = find_contamination(
        read_corpus(spark, input_dir), read_corpus(spark, input_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-word spans that also occur in an earlier document and report the words removed per document."""
    deduped_df = remove_repeated_passages(read_corpus(spark, input_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles and group fingerprints linked by Hamming distance <= 4."""
    groups_df = near_duplicate_groups(read_corpus(spark, input_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(BYTE_RANKS_FILENAME, tokenizer_dir)
    )
    encoded_df = encode_texts(read_corpus(spark, input_dir), vocabulary).withColumn(
        "ids_sha256", F.sha2("token_ids", 256)
    )
    return (
        decode_ids(encoded_df, vocabulary)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def fill_in_middle_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents, returning digests of each output and its restored text."""
    return fill_in_middle(
        stored(frame_documents(read_corpus(spark, input_dir)))
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        frames_sha256("frames").alias("output_sha256"),
        frames_sha256(restore("frames", "form")).alias("restored_sha256"),
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each source's divergence from other sources in its language, and its 200 most overrepresented terms."""
    return audit_sources(read_corpus(spark, input_dir))


JOBS = (
    best_fit_packing,
    repetition_quality,
    license_scan,
    line_chunk_dedup,
    suffix_array_dedup,
    language_identification,
    language_model_scores,
    benchmark_contamination,
    substring_dedup,
    simhash_groups,
    byte_bpe_round_trip,
    fill_in_middle_round_trip,
    source_divergence,
)
