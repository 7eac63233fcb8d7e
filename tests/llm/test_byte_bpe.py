"""Test chunked BPE encoding against tiktoken on whole texts, and round-trip decoding. All texts are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, jobs
from shelfcast.llm.byte_bpe import ChunkSettings, decode_ids, encode_texts
from shelfcast.llm.byte_ranks import Vocabulary
from shelfcast.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpora import row_multiset, create_df, edge_case_texts, random_text

FRAGMENTS = [
    *"''lrves  \n\t\xa0\x1c\x007!é語😀",
    "'ll",
    "'re",
    " word",
    "   ",
    "12345",
    "<|endoftext|>",
]
# Splits digits into groups of three, so a chunk that starts inside a long number stays misaligned.
GROUPED_DIGITS_PATTERN = r"[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(jobs.BYTE_RANKS_FILENAME))


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    return make_reference_encoder(vocabulary)


def make_reference_encoder(vocabulary):
    pattern = vocabulary.pattern.pattern
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_DTYPE
    ).tobytes()


def make_random_docs(n_docs):
    rng = random.Random(n_docs)
    return [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))))
        for doc_id in range(n_docs)
    ]


def assert_round_trip(spark, rows, vocabulary, chunking):
    encoded_df = encode_texts(create_df(spark, rows), vocabulary, chunking)
    reference_encode = make_reference_encoder(vocabulary)
    decoded_df = decode_ids(
        encoded_df.selectExpr("*", "token_ids AS ids", "'earlier' AS decoded"),
        vocabulary,
    )
    assert row_multiset(decoded_df, "doc_id", "ids", "n_tokens", "decoded") == Counter(
        (
            doc_id,
            reference_encode(text),
            len(reference_encode(text)) // 4,
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    )
)
def test_piecewise_encoding_matches_tiktoken(vocabulary, ids_of, text):
    assert vocabulary.encode(vocabulary.pieces(text)) == ids_of(text)


def test_pretokenization_of_recent_unicode_characters_matches_tiktoken(
    vocabulary, ids_of
):
    text = "".join(
        f"a{character}'s 1{character}'t "
        for character in [*vocabulary.stand_ins, "\U000323b0", "\u088f"]
    )
    assert vocabulary.encode(vocabulary.pieces(text)) == ids_of(text)


@pytest.mark.parametrize(
    "chunking", [ChunkSettings(5, 5), ChunkSettings(23, 16)], ids=str
)
def test_round_trip_is_independent_of_chunk_settings(spark, vocabulary, chunking):
    assert_round_trip(spark, make_random_docs(600), vocabulary, chunking)


def test_round_trip_handles_edge_cases_and_long_inputs(spark, vocabulary):
    rows = (
        edge_case_texts() * 2
        + [(None, random_text(1, 20_000))] * 2
        + [(7, random_text(2, 9_000)), (7, "one " + "ab" * 50_000)]
    )
    assert_round_trip(spark, rows, vocabulary, ChunkSettings())


def test_misaligned_chunks_are_widened(cluster_like):
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(jobs.BYTE_RANKS_FILENAME), GROUPED_DIGITS_PATTERN
    )
    assert_round_trip(
        cluster_like,
        [*make_random_docs(200), (1, "a " + "1234567" * 40)],
        vocabulary,
        ChunkSettings(20, 16),
    )


def test_typical_text_does_not_require_chunk_widening(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe.ChunkSettings, "widened", pytest.fail)
    assert_round_trip(
        spark, [(1, random_text(1, 30_000))], vocabulary, ChunkSettings(500, 40)
    )


def test_replaces_invalid_utf8_and_handles_empty_input(spark, vocabulary, ids_of):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert encode_texts(invalid_utf8_df, vocabulary).first().token_ids == ids_of(
        "a\ufffdb"
    )
    assert (
        decode_ids(encode_texts(create_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decodes_partial_characters_to_raw_bytes_and_rejects_invalid_ids(
    spark, vocabulary, ids_of
):
    def decode(ids):
        return decode_ids(
            spark.range(1).select(F.lit(ids).cast("binary").alias("token_ids")),
            vocabulary,
        ).first()[0]

    ids = ids_of("𝔘")
    assert (
        len(ids) > 4
        and decode(ids[:4]) + decode(ids[4:]) + decode(None) == "𝔘".encode()
    )
    for invalid_ids in (
        np.array([len(vocabulary.ranks)], TOKEN_DTYPE).tobytes(),
        b"\0\0\0",
    ):
        with pytest.raises(PythonException, match="not 32-bit ids"):
            decode(invalid_ids)


def test_rejects_invalid_settings(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary.load(str(tmp_path / "ranks"))
    with pytest.raises(ValueError, match="capturing"):
        Vocabulary.load(resolve_tokenizer_path(jobs.BYTE_RANKS_FILENAME), "(a)|.")
    with pytest.raises(ValueError, match="overlap"):
        ChunkSettings(4, 5)


def test_job_reports_digests_of_token_ids_and_decoded_bytes(
    spark, small_chain, small_corpus, ids_of
):
    assert row_multiset(jobs.byte_bpe_round_trip(spark, small_chain), "*") == Counter(
        (
            doc_id,
            len(ids_of(text)) // 4,
            sha256(ids_of(text)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in small_corpus
    )
