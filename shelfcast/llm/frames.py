"""Store texts as lists of independent Zstandard frames that can be sliced and reordered without full decompression.

Concatenating a text's frames gives a valid Zstandard stream. A frame may start in the middle of a word or character.

A *unit* is a word with its leading ASCII whitespace, or a text's trailing whitespace. For each frame, the seek table
stores the cumulative number of units ended and characters started by the end of that frame.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column

from shelfcast.llm.tasks import map_columns
from shelfcast.llm.texts import NOT_SPACE

FRAMES_TYPE = "array<binary>"
FRAME_BYTES = 16 * 1024
COMPRESSION_LEVEL = 1

Frames = list[bytes]

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class SeekableText(NamedTuple):
    """A text's frames and its seek table."""

    frames: Frames
    unit_counts: list[int]
    char_counts: list[int]


class TextPosition(NamedTuple):
    """A position in a text, as a byte offset and a character offset."""

    byte: int
    char: int


class FrameCodec:
    """Compresses, slices and searches frames. Reuse one instance across texts, as it holds the Zstandard contexts."""

    def __init__(self) -> None:
        self.pack = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
        self.unpack = zstandard.ZstdDecompressor().decompress

    def seekable(self, text: bytes, frame_bytes: int = FRAME_BYTES) -> SeekableText:
        """Compress UTF-8 text into frames with a seek table. Empty text produces no frames."""
        chunks = [
            text[start : start + frame_bytes]
            for start in range(0, len(text), frame_bytes)
        ]
        unit_counts = np.searchsorted(
            _unit_ends(text), list(accumulate(map(len, chunks))), side="right"
        )
        return SeekableText(
            list(map(self.pack, chunks)),
            unit_counts.tolist(),
            list(accumulate(map(_count_characters, chunks))),
        )

    def seek(self, text: SeekableText, n_units: int) -> TextPosition:
        """Return the position after ``n_units`` units, decompressing only the frame that contains it."""
        if not n_units:
            return TextPosition(0, 0)
        index = bisect_left(text.unit_counts, n_units)
        units_before, chars_before = (
            (text.unit_counts[index - 1], text.char_counts[index - 1])
            if index
            else (0, 0)
        )
        content = self.unpack(text.frames[index])
        offset = int(_unit_ends(content)[n_units - units_before - 1])
        return TextPosition(
            decompressed_size(text.frames[:index]) + offset,
            chars_before + _count_characters(content[:offset]),
        )

    def excerpt(self, frames: Frames, start: int, stop: int) -> Frames:
        """Return frames for the byte range ``[start, stop)``, recompressing partial frames and reusing whole ones."""
        selected, position = [], 0
        for frame in frames:
            size = zstandard.frame_content_size(frame)
            low = max(start - position, 0)
            high = min(stop - position, size)
            if low < high:
                selected.append(
                    frame
                    if high - low == size
                    else self.pack(self.unpack(frame)[low:high])
                )
            position += size
        return selected

    def stream(self, frames: Frames | None) -> Iterator[bytes]:
        """Lazily decompress the content, one frame at a time."""
        return map(self.unpack, frames or ())

    def find(self, frames: Frames, needles: Sequence[bytes]) -> dict[bytes, int]:
        """Return the byte offset of each needle's first match, which may span frames. Unmatched needles are omitted."""
        matches, overlap, position = {}, b"", 0
        for content in self.stream(frames):
            window = overlap + content
            for needle in needles:
                if needle not in matches and (offset := window.find(needle)) >= 0:
                    matches[needle] = position - len(overlap) + offset
            if len(matches) == len(needles):
                break
            overlap = window[-max(map(len, needles)) :]
            position = position + len(content)
        return matches


def decompressed_size(frames: Frames) -> int:
    """Return the total decompressed size in bytes, read from the frame headers."""
    return sum(map(zstandard.frame_content_size, frames))


def frames_text(frames: Column | str) -> Column:
    """Decompress a column of frames to text. Nulls become empty strings."""

    def decompress(column: pa.Array) -> pa.Array:
        codec = FrameCodec()
        return pa.array(
            (b"".join(codec.stream(row.as_py())) for row in column), pa.binary()
        )

    return map_columns(decompress, "binary", frames).cast("string")


def frames_sha256(frames: Column | str) -> Column:
    """Compute the text's SHA-256 hex digest, decompressing one frame at a time."""

    def compute_digests(column: pa.Array) -> pa.Array:
        codec, digests = FrameCodec(), []
        for row in column:
            hasher = hashlib.sha256()
            for content in codec.stream(row.as_py()):
                hasher.update(content)
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    return map_columns(compute_digests, "string", frames)


def _unit_ends(content: bytes) -> np.ndarray:
    """Return the end offset of each word followed by whitespace, plus the end offset of the content."""
    in_word = np.frombuffer(content.translate(NOT_SPACE), bool)
    return np.append(np.flatnonzero(in_word[:-1] > in_word[1:]) + 1, len(content))


def _count_characters(content: bytes) -> int:
    return len(content.translate(None, _CONTINUATION_BYTES))
