"""Text batches stored as a single UTF-8 byte array, for vectorized word-level processing.

All separators are ASCII, and multi-byte characters never contain ASCII bytes, so word boundaries can be found
without decoding.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.hashing import span_hashes
from shelfcast.llm.ranges import (
    members,
    lengths_to_offsets,
    row_indices,
    batch_slices,
    runs,
)


def byte_class(allowed: bytes, *, negated: bool = False) -> bytes:
    """Build a translation table that maps allowed bytes to 1 and all others to 0, or the reverse if ``negated``."""
    return bytes((value in allowed) != negated for value in range(256))


NOT_SPACE = byte_class(b" \t\n\v\f\r", negated=True)
NOT_NEWLINE = byte_class(b"\n", negated=True)
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)

SPANS_TYPE = "array<struct<start: long, stop: long>>"

# A gather needs an 8-byte index for every byte, so it is batched to limit memory use.
_BYTES_PER_GATHER = 32 * 1024


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a batch from a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Extract one text per byte range. The ranges may overlap."""
        parts = [
            data[members(starts[row_slice], stops[row_slice])]
            for row_slice in batch_slices(stops - starts, _BYTES_PER_GATHER)
        ]
        return cls(
            np.concatenate([data[:0], *parts]), lengths_to_offsets(stops - starts)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def within(self, allowed: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given :func:`byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(allowed), bool)

    def words(self, allowed: bytes = NOT_SPACE) -> Words:
        """Split the texts into words, defined as maximal runs of bytes in the given :func:`byte_class`."""
        starts, stops = runs(self.within(allowed), self.offsets)
        return Words(self.data, starts, stops, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``j`` is ``data[starts[j]:stops[j]]``, and text ``i`` contains words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self) -> pa.Array:
        """Return all words as a single Arrow binary array."""
        return Texts.cut(self.data, self.starts, self.stops).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return span_hashes(self.data, self.starts, self.stops)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integers. Codes are only comparable within this batch."""
        return self.to_arrow().dictionary_encode().indices.to_numpy()

    def only(self, mask: np.ndarray) -> Words:
        """Filter each text to the words selected by ``mask``."""
        return Words(
            self.data,
            self.starts[mask],
            self.stops[mask],
            lengths_to_offsets(mask)[self.offsets],
        )

    def joined(self) -> Texts:
        """Join each text's words with single spaces."""
        needs_separator = np.ones(len(self), bool)
        needs_separator[self.offsets[self.offsets > 0] - 1] = False
        padded_words = Texts.cut(self.data, self.starts, self.stops + needs_separator)
        padded_words.data[padded_words.offsets[1:][needs_separator] - 1] = ord(" ")
        return Texts(padded_words.data, padded_words.offsets[self.offsets])

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Return one text per word range, joined with single spaces. The ranges may overlap."""
        word_indices = members(starts, stops)
        return Words(
            self.data,
            self.starts[word_indices],
            self.stops[word_indices],
            lengths_to_offsets(stops - starts),
        ).joined()


def span_lists(starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert sorted batch-level ranges to a ``SPANS_TYPE`` column of spans relative to the start of each text."""
    text_starts = offsets[row_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), spans)
