"""Byte-level BPE vocabulary in tiktoken's rank format, with pre-tokenization, encoding and decoding."""

from __future__ import annotations

import base64
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from shelfcast.llm.texts import Texts
from shelfcast.llm.tokens import TOKEN_DTYPE

# Pre-tokenization pattern for the GPT-2-style byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimiter for joining pieces so they can be encoded in a single call, unless a piece contains it.
_SEPARATOR = "\0"

_SINGLE_BYTES = {bytes([value]): value for value in range(256)}
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """BPE ranks keyed by token bytes, and the pattern that splits text into independently encoded *pieces*.

    The pattern's matches must cover every character, and it must not use lookbehind.
    """

    ranks: dict[bytes, int]
    pattern: regex.Pattern
    stand_ins: dict[str, str]

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        compiled_pattern = regex.compile(pattern)
        if not ranks.keys() >= _SINGLE_BYTES.keys():
            raise ValueError(
                f"{path} is no byte-level vocabulary: it lacks a token for some single byte."
            )
        if compiled_pattern.groups:
            raise ValueError("The split pattern must not have capturing groups.")
        return cls(ranks, compiled_pattern, _unicode_substitutions(pattern))

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into the pattern's matches, from left to right."""
        if text.isascii() or self._disputed.isdisjoint(text):
            return self.pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(text.translate(self._masking))
        ]

    def encode(self, pieces: Sequence[str]) -> bytes:
        """Apply BPE merges within each piece, lowest rank first, and return the ids as little-endian uint32 bytes."""
        joined = _SEPARATOR.join(pieces)
        if joined.count(_SEPARATOR) < len(pieces):
            ids = self._separated.encode_to_numpy(joined)
        else:
            ids = [
                token
                for piece in pieces
                for token in self._whole.encode_ordinary(piece)
            ]
        return np.asarray(ids, TOKEN_DTYPE).tobytes()

    def decode(self, encoded: Texts) -> Texts:
        """Decode each row's ids to concatenated token bytes, left raw because a token may not be valid UTF-8."""
        ids = (
            encoded.data.view(TOKEN_DTYPE)
            if not (encoded.offsets % TOKEN_DTYPE.itemsize).any()
            else None
        )
        if (
            ids is None
            or ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("These bytes are not 32-bit ids of the vocabulary.")
        token_bytes = Texts.of(tokens)
        return Texts(
            token_bytes.data,
            token_bytes.offsets[encoded.offsets // TOKEN_DTYPE.itemsize],
        )

    @cached_property
    def _separated(self) -> tiktoken.Encoding:
        return _build_encoding(f"[^{_SEPARATOR}]+", self.ranks)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return _build_encoding("(?s).+", self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    @cached_property
    def _disputed(self) -> frozenset[str]:
        return frozenset(self.stand_ins)

    @cached_property
    def _masking(self) -> dict[int, str]:
        return str.maketrans(self.stand_ins)

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks, self.pattern, self.stand_ins)


@cache
def _unicode_substitutions(pattern: str) -> dict[str, str]:
    """Map each character that ``regex`` and tiktoken classify differently to a substitute character.

    Both libraries classify the substitute the way tiktoken classifies the original. They may use different Unicode
    versions, in which case only one of them recognizes a newly added letter.
    """
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in _SURROGATES
    )
    char_classes, mismatched_chars = [], set()
    for class_pattern in set(regex.findall(r"\\p\{\w+\}", pattern)):
        char_class = set(
            bytes(
                _build_encoding(f"{class_pattern}+", _SINGLE_BYTES).encode_ordinary(
                    all_chars
                )
            ).decode()
        )
        char_classes.append(char_class)
        mismatched_chars |= char_class.symmetric_difference(
            "".join(regex.findall(f"{class_pattern}+", all_chars))
        )

    def classify(char: str) -> tuple[bool, ...]:
        return tuple(char in char_class for char_class in char_classes)

    substitutes = {
        classify(char): char
        for char in sorted({all_chars[-1]}.union(*char_classes) - mismatched_chars)
    }
    return {char: substitutes[classify(char)] for char in mismatched_chars}


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
