"""Tokenize documents and split those that exceed the sequence length into pieces."""

import os
import re
import string
import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from shelfcast.errors import SetupError
from shelfcast.llm.ranges import members, lengths_to_offsets, row_indices
from shelfcast.llm.tables import select_id_and_text
from shelfcast.llm.tasks import Columns, map_chunks, repartition_if_small
from shelfcast.llm.texts import Texts

TOKEN_DTYPE = np.dtype("<u4")

# Per-worker word cache limits: entry count and total bytes of words and ids. Exceeding either clears the cache.
REMEMBERED_WORDS = 1_300_000
MAX_CACHE_BYTES = 64 * 1024 * 1024

# Larger batches have a lower proportion of distinct words to encode.
BYTES_PER_BATCH = 4 * 1024 * 1024

_LATIN_STEM = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LOWER_STEM = re.compile("[a-zß-öø-ÿ]+")
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())
_PROBE_TEXT = "A Word,  then\tMORE words.\nÉté 42 times; isn't it?"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


class TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as little-endian 32-bit token ids, without adding special tokens."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE).tobytes()

    def encode_all(self, texts: Texts) -> Texts:
        """Return the token ids of each text."""
        return Texts.of(
            pa.array(map(self.encode, texts.to_arrow().to_pylist()), pa.large_binary())
        )


class WordEncoder:
    """Encoder that tokenizes each distinct word once and caches the ids of up to ``REMEMBERED_WORDS`` words.

    Produces the same ids as :class:`TextEncoder` several times faster, provided the tokenizer drops whitespace, folds
    case, preserves accents and splits punctuation from letters. A check on a probe text rejects most other tokenizers.
    """

    def __init__(self, plain: TextEncoder):
        self._words = self._ids = _EMPTY_BINARY_ARRAY
        self.plain, tokenizer = plain, plain.tokenizer
        self._stages = (
            tokenizer.pre_tokenizer or WhitespaceSplit()
        ).pre_tokenize_str, tokenizer.model.tokenize
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        ).encode()
        if self.encode(probe) != plain.encode(probe):
            raise ValueError(
                "This tokenizer gives other ids if it is applied word by word."
            )

    def __len__(self) -> int:
        return len(self._words)

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.plain,)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as little-endian 32-bit token ids, without adding special tokens."""
        return self.encode_all(Texts.of(pa.array([text]))).data.tobytes()

    def encode_all(self, texts: Texts) -> Texts:
        """Return the token ids of each text.

        Latin-script words are lowercased and looked up separately from their trailing punctuation.
        """
        word_lists = pc.ascii_split_whitespace(texts.to_arrow().view(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        trimmed = pc.ascii_rtrim(words.dictionary, string.punctuation)
        latin_stems = pc.if_else(
            pc.match_substring_regex(trimmed, _LATIN_STEM), trimmed, None
        )
        stems = pc.coalesce(pc.utf8_lower(latin_stems), words.dictionary)
        raw_words = Texts.of(words.dictionary)
        suffixes = Texts.cut(
            raw_words.data,
            raw_words.offsets[:-1] + pc.binary_length(stems).to_numpy(),
            raw_words.offsets[1:],
        )
        encoded_parts = self._look_up(
            pa.concat_arrays([stems.view(pa.large_binary()), suffixes.to_arrow()])
        )
        encoded_words = pc.binary_join_element_wise(
            encoded_parts[: len(stems)],
            encoded_parts[len(stems) :],
            pa.scalar(b"", encoded_parts.type),
        )
        ids = Texts.of(encoded_words.take(words.indices))
        return Texts(ids.data, ids.offsets[word_lists.offsets.to_numpy()])

    def _look_up(self, words: pa.Array) -> pa.Array:
        distinct = words.dictionary_encode()
        match_indices = pc.index_in(self._words, distinct.dictionary)
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        cache_misses = distinct.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self) + np.arange(len(cache_misses))
        self._ids = ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    map(self._encode_word, cache_misses.to_pylist()), cache_misses.type
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        if (
            len(self) > REMEMBERED_WORDS
            or self._words.nbytes + ids.nbytes > MAX_CACHE_BYTES
        ):
            self._words = self._ids = _EMPTY_BINARY_ARRAY
        return ids.take(cache_indices[distinct.indices.to_numpy()])

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        return (
            self._encode_stem(text)
            if _LOWER_STEM.fullmatch(text)
            else self.plain.encode(word)
        )

    def _encode_stem(self, stem: str) -> bytes:
        """Encode a lowercase stem, which needs no normalization. ASCII stems also need no pre-tokenization."""
        pre_tokenize, tokenize = self._stages
        pieces = (
            [stem] if stem.isascii() else [piece for piece, _ in pre_tokenize(stem)]
        )
        ids = [token.id for piece in pieces for token in tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    *,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the ids into pieces of ``capacity`` tokens.

    The last piece may be shorter. A null or empty text produces one piece containing only ``end_id``. Every row
    produces its own pieces, including duplicate rows and rows with null ids. Empty input produces no rows.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file, which is read on the driver and broadcast to the executors.
        by_word: Whether to use a :class:`WordEncoder`.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
        ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain = TextEncoder(tokenizer)
    # A worker deserializes a broadcast only once, so all of its tasks share the word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(
        WordEncoder(plain) if by_word else plain
    )
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    tokenize_batch = partial(_pieces, encoder, capacity, end_id)
    return map_chunks(
        repartition_if_small(select_id_and_text(docs)),
        tokenize_batch,
        schema,
        chunk_bytes=BYTES_PER_BATCH,
    )


def _pieces(
    encoder: Broadcast, capacity: int, end_id: int, docs: pa.RecordBatch
) -> Columns:
    # Each task has one core, so the tokenizer's own thread pool would only add context switches.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoded = encoder.value.encode_all(Texts.of(docs["text"]))
    # Arrow's memory pool would otherwise retain old copies of the word cache as it grows.
    pa.default_memory_pool().release_unused()
    text_offsets = encoded.offsets // TOKEN_DTYPE.itemsize
    ids = np.insert(encoded.data.view(TOKEN_DTYPE), text_offsets[1:], end_id)
    offsets = text_offsets + np.arange(len(text_offsets))
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = row_indices(lengths_to_offsets(piece_counts))
    piece_indices = members(np.zeros_like(piece_counts), piece_counts)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, offsets[-1]
    )
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": np.diff(piece_offsets),
        "token_ids": Texts(
            ids.view(np.uint8), piece_offsets * TOKEN_DTYPE.itemsize
        ).to_arrow(),
    }
