"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) on seekable compressed frames.

A corpus is compressed into frames once and can then be transformed with any number of seeds. The transformation looks
up its two split points in the seek table and decompresses only the frames that contain them; all other frames are
reordered as is. Every random choice is derived from the seed and the ``doc_id``, and no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    FRAME_BYTES,
    FRAMES_TYPE,
    FrameCodec,
    Frames,
    SeekableText,
    decompressed_size,
)
from shelfcast.llm.tables import select_id_and_text
from shelfcast.llm.tasks import (
    Columns,
    map_batches,
    map_chunks,
    map_columns,
    repartition_if_small,
)

PREFIX, MIDDLE, SUFFIX = MARKERS = b"<P>", b"<M>", b"<S>"

PLAIN = "plain"
# Segment order for each FIM format. Each segment is preceded by its marker.
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAMED_SCHEMA = f"doc_id long, has_marker boolean, frames {FRAMES_TYPE}, unit_counts array<long>, char_counts array<long>"
_TRANSFORMED_SCHEMA = f"doc_id long, n long, form string, prefix_chars long, middle_chars long, frames {FRAMES_TYPE}"


@dataclass(frozen=True)
class InfillingSettings:
    """``transformed_pct`` percent of the texts are transformed; ``spm_pct`` percent of those put the suffix first."""

    seed: int = 42
    transformed_pct: int = 50
    spm_pct: int = 80

    def draw(self, index: int) -> Column:
        """Return one of a document's four pseudorandom numbers: eight hex digits of the SHA-256 of ``seed:doc_id``."""
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def frame_documents(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Compress each full text into frames of ``frame_bytes``. The frame size affects downstream cost, not results.

    A null text is treated as empty and has no frames. Rows are processed independently, regardless of id or
    duplicates. Other columns are neither read nor returned, and empty input returns no rows. This is the only step
    that holds a full uncompressed text in memory, using up to about ten times its size.

    Returns:
        One row per input row with ``doc_id``, ``has_marker`` (whether the text contains any of the ``MARKERS``),
        ``frames``, and the seek table as ``unit_counts`` and ``char_counts``.
    """
    if frame_bytes < 1:
        raise ValueError("A frame needs at least one byte.")
    return map_chunks(
        repartition_if_small(select_id_and_text(docs)),
        partial(_frame_batch, frame_bytes),
        _FRAMED_SCHEMA,
    )


def fill_in_middle(
    framed_df: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Split a fraction of the texts at two random unit offsets and move the middle segment to the end.

    The input comes from :func:`frame_documents`. A text is left unchanged if it is empty, has a null id, or contains a
    marker, which would make it impossible to restore. The middle is empty if the split points are equal; the prefix
    and suffix can also be empty. Duplicate rows get identical results. Other columns are neither read nor returned,
    and empty input returns no rows. Long texts are never fully decompressed.

    Returns:
        One row per input row with ``doc_id``, ``n`` (unit count), ``form`` (``plain`` or one of the ``LAYOUTS``),
        ``prefix_chars`` and ``middle_chars`` (null if plain), and the output ``frames``, which ``frames_text``
        decompresses.
    """
    n_units = F.coalesce(F.try_element_at("unit_counts", F.lit(-1)), F.lit(0))
    should_transform = (
        (n_units > 0)
        & ~F.col("has_marker")
        & (settings.draw(2) % 100 < settings.transformed_pct)
    )
    layout = F.when(settings.draw(3) % 100 < settings.spm_pct, "spm").otherwise("psm")
    planned = framed_df.select(
        "doc_id",
        *SeekableText._fields,
        n_units.alias("n"),
        F.when(should_transform, layout).otherwise(PLAIN).alias("form"),
        F.sort_array(
            F.array(settings.draw(0) % (n_units + 1), settings.draw(1) % (n_units + 1))
        ).alias("cuts"),
    )
    return map_batches(planned, partial(map, _transform_batch), _TRANSFORMED_SCHEMA)


def restore(frames: Column | str, form: Column | str) -> Column:
    """Reconstruct the original text's frames using only the frames and form returned by :func:`fill_in_middle`."""

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        codec = FrameCodec()
        originals = (
            _restore(codec, output.as_py(), name)
            for output, name in zip(outputs, forms.to_pylist())
        )
        return pa.array(originals, pa.list_(pa.binary()))

    return map_columns(restore_batch, FRAMES_TYPE, frames, form)


def _frame_batch(frame_bytes: int, docs: pa.RecordBatch) -> Columns:
    codec = FrameCodec()
    texts = docs["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    seekable_columns = zip(
        SeekableText._fields,
        zip(*(codec.seekable(text, frame_bytes) for text in texts)),
    )
    has_marker = [any(marker in text for marker in MARKERS) for text in texts]
    return {
        "doc_id": docs["doc_id"],
        "has_marker": has_marker,
        **dict(seekable_columns),
    }


def _transform_batch(planned: pa.RecordBatch) -> Columns:
    codec, outputs = FrameCodec(), []
    for form, split_points, *fields in zip(
        *(planned[name].to_pylist() for name in ("form", "cuts", *SeekableText._fields))
    ):
        text = SeekableText(*fields)
        outputs.append(
            (None, None, text.frames)
            if form == PLAIN
            else _rearrange(codec, text, split_points, form)
        )
    output_columns = dict(
        zip(("prefix_chars", "middle_chars", "frames"), zip(*outputs))
    )
    return {
        "doc_id": planned["doc_id"],
        "n": planned["n"],
        "form": planned["form"],
        **output_columns,
    }


def _rearrange(
    codec: FrameCodec, text: SeekableText, split_points: list[int], form: str
) -> tuple[int, int, Frames]:
    """Return the prefix and middle lengths in characters, and the reordered frames."""
    start, end = (codec.seek(text, unit_offset) for unit_offset in split_points)
    byte_ranges = {
        PREFIX: (0, start.byte),
        MIDDLE: (start.byte, end.byte),
        SUFFIX: (end.byte, decompressed_size(text.frames)),
    }
    output = []
    for marker in LAYOUTS[form]:
        output += [
            codec.pack(marker),
            *codec.excerpt(text.frames, *byte_ranges[marker]),
        ]
    return start.char, end.char - start.char, output


def _restore(codec: FrameCodec, frames: Frames, form: str) -> Frames:
    if form == PLAIN:
        return frames
    offsets = codec.find(frames, MARKERS)
    layout = LAYOUTS[form]
    if tuple(sorted(offsets, key=offsets.get)) != layout:
        raise ValueError(
            f"This output does not have the markers of the form {form} in their order."
        )
    ends = dict(
        zip(
            layout,
            [*(offsets[marker] for marker in layout[1:]), decompressed_size(frames)],
        )
    )
    return [
        frame
        for marker in MARKERS
        for frame in codec.excerpt(frames, offsets[marker] + len(marker), ends[marker])
    ]
