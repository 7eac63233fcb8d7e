"""Test fill-in-the-middle on compressed frames against plain string slicing. All texts are synthetic."""

import io
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.frames import FrameCodec, frames_sha256, frames_text
from shelfcast.llm.infilling import (
    InfillingSettings,
    fill_in_middle,
    frame_documents,
    restore,
)
from tests.llm.corpora import row_multiset, create_df, edge_case_texts, random_text

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
FRAGMENTS = [*"aé語😀  \n\t\v\xa0\x1c\0<>PM", "<S", "word"]
ALWAYS_INFILL = InfillingSettings(transformed_pct=100)


def expected_infilling(doc_id, text, infilling=InfillingSettings()):
    text, units = text or "", UNIT_PATTERN.findall(text or "")
    digest = sha256(f"{infilling.seed}:{doc_id}".encode()).hexdigest()
    split_hash_a, split_hash_b, sample_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or sample_hash % 100 >= infilling.transformed_pct
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if form_hash % 100 < infilling.spm_pct:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def hexdigest(text):
    return sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), st.integers(1, 9)
)
def test_seek_table_locates_every_unit_boundary(text, frame_bytes):
    codec = FrameCodec()
    units = UNIT_PATTERN.findall(text)
    seekable = codec.seekable(text.encode(), frame_bytes)
    assert seekable.unit_counts[-1:] == ([len(units)] if text else [])
    for count in range(len(units) + 1):
        prefix = "".join(units[:count])
        assert codec.seek(seekable, count) == (len(prefix.encode()), len(prefix))


@pytest.mark.parametrize(
    "frame_bytes, infilling",
    [
        (3, ALWAYS_INFILL),
        (64, InfillingSettings(7, 90, 10)),
        (16384, InfillingSettings()),
    ],
)
def test_output_matches_string_slicing_and_round_trips(spark, frame_bytes, infilling):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))))
        for doc_id in range(-200, 200)
    ]
    rows += edge_case_texts() * 2 + [
        (None, "no id"),
        (2**62, random_text(1, 30_000)),
        (3, "a <M> b"),
        (4, "<P>"),
        (5, "é<S>"),
    ]
    result = fill_in_middle(
        frame_documents(create_df(spark, rows), frame_bytes), infilling
    )
    text_cols = frames_text("frames"), frames_text(restore("frames", "form"))
    assert row_multiset(result, *result.columns[:-1], *text_cols) == Counter(
        (*expected_infilling(*row, infilling), row[1] or "") for row in rows
    )


def test_only_split_frames_change_and_output_is_valid_zstandard_stream(spark):
    text = random_text(1, 20_000)
    framed_df = frame_documents(create_df(spark, [(1, text)]), 1000)
    before = framed_df.first().frames
    after = fill_in_middle(framed_df, ALWAYS_INFILL).first().frames
    assert len(before) > 100 and 1 <= len(set(before) - set(after)) <= 2
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(b"".join(after)), read_across_frames=True
    )
    assert reader.read().decode() == expected_infilling(1, text, ALWAYS_INFILL)[-1]


def test_restores_text_from_reframed_output(spark):
    reframed_df = frame_documents(create_df(spark, [(1, "<S> c<<P>a<M> <b")]), 2)
    assert (
        reframed_df.select(frames_text(restore("frames", F.lit("spm")))).first()[0]
        == "a <b c<"
    )
    with pytest.raises(PythonException, match="markers of the form psm"):
        reframed_df.select(restore("frames", F.lit("psm"))).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        fill_in_middle(frame_documents(create_df(spark, [])))
        .select(frames_sha256("frames"))
        .collect()
        == []
    )


def test_job_reports_digests_of_output_and_restored_text(
    spark, small_chain, small_corpus
):
    expected = [
        (*expected_infilling(doc_id, text), text) for doc_id, text in small_corpus
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert row_multiset(
        jobs.fill_in_middle_round_trip(spark, small_chain), "*"
    ) == Counter(
        (*row, hexdigest(output), hexdigest(text)) for *row, output, text in expected
    )
