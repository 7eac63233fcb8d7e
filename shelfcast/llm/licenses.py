"""Detect license texts and notices in documents using patience alignment against templates.

Each document is searched in full for every template's *seeds*: a set of words of which any match must contain at
least one. The template is aligned with the words around each seed hit. Coverage is the number of aligned words divided
by the number of template words plus inserted words. License variants can differ by only a word or two, which coverage
cannot distinguish, so marker phrases such as the name or version must also match contiguously. This prevents an
unknown variant from being classified as a more permissive known one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.alignment import patience_alignment
from shelfcast.llm.license_templates import TEMPLATES, Template
from shelfcast.llm.tables import select_id_and_text
from shelfcast.llm.tasks import Columns, map_chunks, repartition_if_small
from shelfcast.llm.texts import ALPHANUMERIC, Texts, Words

_MATCHES_TYPE = (
    "array<struct<license: string, coverage: double, n_aligned: int, n_missing: int, n_inserted: int, "
    "start: long, stop: long>>"
)

# Number of words before and after a match to search for exclusion phrases.
CONTEXT_WORDS = 10

# Words that negate a notice when they directly precede it, and the linking words allowed in between. A notice at
# the start of a line is only negated through a linking word, since the previous line may be unrelated.
_NEGATION_WORDS = (
    r"not|never|nor|no\s+longer|formerly|previously|cannot|[a-z]+n(?:'|’)t"
)
_LINKING_WORDS = "be|been|licensed|licenced|released|distributed|published|available|covered|by|under|the|terms|of|a|an"
_NEGATION_PATTERN = re.compile(
    rf"\b(?:{_NEGATION_WORDS})(?: +|(?:\s+(?:{_LINKING_WORDS}))+\s+)\Z".encode()
)
_NEGATION_LOOKBACK_BYTES = 80


class Match(NamedTuple):
    """A template match covering the byte range ``[start, stop)`` of a text.

    A substituted word counts as missing but not as inserted.
    """

    license: str
    coverage: float
    n_aligned: int
    n_missing: int
    n_inserted: int
    start: int
    stop: int

    @property
    def support(self) -> int:
        """The match score: aligned words minus missing and inserted words."""
        return self.n_aligned - self.n_missing - self.n_inserted


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template as word hashes, with a search margin of ``spare`` words per side. Marks and seeds are word indices."""

    license: str
    words: list[int]
    counts: Counter[int]
    marks: list[range]
    marked_words: set[int]
    unless: list[list[int]]
    unless_then: list[list[int]]
    seeds: list[int]
    min_coverage: float
    spare: int

    @classmethod
    def of(
        cls, template: Template, min_coverage: float, slack: float
    ) -> _CompiledTemplate:
        """Compile a template and select its seeds.

        The seed is the first word of the first marker phrase. Without markers, the seeds are the longest words,
        one more than the number of words allowed to be missing.
        """
        tokens = _words(pa.array([template.text]))
        word_hashes = tokens.hashes().tolist()
        marks = [
            _find_phrase(phrase, word_hashes)
            for phrase in _hash_phrases(template.marks)
        ]
        if not word_hashes or not all(marks):
            raise ValueError(
                f"A template for {template.license} needs words, and its marks must be among them."
            )
        min_aligned = next(
            count
            for count in range(1, len(word_hashes) + 1)
            if count / len(word_hashes) >= min_coverage
        )
        longest_first = np.argsort(tokens.starts - tokens.stops, kind="stable").tolist()
        return cls(
            license=template.license,
            words=word_hashes,
            counts=Counter(word_hashes),
            marks=marks,
            marked_words={word_hashes[pos] for mark in marks for pos in mark},
            unless=_hash_phrases(template.unless),
            unless_then=_hash_phrases(template.unless_then),
            seeds=(
                [marks[0].start]
                if marks
                else longest_first[: len(word_hashes) - min_aligned + 1]
            ),
            min_coverage=min_coverage,
            spare=round(slack * len(word_hashes)),
        )

    def match(
        self, words: Words, hashes: np.ndarray, doc_idx: int, approx_start: int
    ) -> Match | None:
        """Align the template with a document near batch word index ``approx_start``. Return the match, or ``None``."""
        doc_start = words.offsets[doc_idx]
        doc_stop = words.offsets[doc_idx + 1]
        template_len = len(self.words)
        window_start = max(approx_start - self.spare, doc_start)
        window = hashes[
            window_start : min(approx_start + template_len + self.spare, doc_stop)
        ].tolist()
        shared = self.counts.keys() & window
        if (
            not shared >= self.marked_words
            or sum(map(self.counts.get, shared)) / template_len < self.min_coverage
        ):
            return None

        pairs = patience_alignment(window, self.words)
        shifts = {
            template_pos: window_pos - template_pos
            for window_pos, template_pos in pairs
        }
        n_inserted = sum(
            max(curr - prev, 0) for prev, curr in pairwise(shifts.values())
        )
        coverage = len(pairs) / (template_len + n_inserted)
        marks_intact = all(
            mark.start in shifts and len(set(map(shifts.get, mark))) == 1
            for mark in self.marks
        )
        if coverage < self.min_coverage or not marks_intact:
            return None

        first_word = window_start + pairs[0][0]
        last_word = window_start + pairs[-1][0]
        forward_context = hashes[
            first_word : min(last_word + 1 + CONTEXT_WORDS, doc_stop)
        ].tolist()
        full_context = (
            hashes[max(first_word - CONTEXT_WORDS, doc_start) : first_word].tolist()
            + forward_context
        )
        for phrases, context in (
            (self.unless, full_context),
            (self.unless_then, forward_context),
        ):
            if any(_find_phrase(phrase, context) for phrase in phrases):
                return None
        start = words.starts[first_word]
        stop = words.stops[last_word]
        lookback_start = words.starts[
            max(
                np.searchsorted(words.starts, start - _NEGATION_LOOKBACK_BYTES),
                doc_start,
            )
        ]
        if _NEGATION_PATTERN.search(words.data[lookback_start:start].tobytes()):
            return None
        return Match(
            self.license,
            coverage,
            len(pairs),
            template_len - len(pairs),
            n_inserted,
            start,
            stop,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    slack: float = 0.3,
) -> DataFrame:
    """Detect the licenses declared in each document.

    Matching ignores case, ASCII punctuation and line breaks. Matches are ranked by ``support``, with ties broken by
    start position and then license name. A match is dropped if it overlaps a higher-ranked one or is negated, as in
    "no longer released under". Null or empty text has no matches. Each row is scanned in full and independently,
    regardless of its id or any duplicates. Other columns are neither read nor returned. Empty input produces an
    empty result.

    Args:
        min_coverage: Minimum ratio of aligned words to template words plus inserted words.
        slack: Insertions allowed on each side of a seed, as a fraction of the template's word count.

    Returns:
        One row per input row with ``doc_id`` and its ``matches``, best first, with the fields of :class:`Match`.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1.")
    by_seed = defaultdict(list)
    for compiled in (
        _CompiledTemplate.of(template, min_coverage, slack) for template in templates
    ):
        for seed in compiled.seeds:
            by_seed[compiled.words[seed]].append((compiled, seed))
    scan_batch = partial(_scan, dict(by_seed))
    return map_chunks(
        repartition_if_small(select_id_and_text(docs)),
        scan_batch,
        f"doc_id long, matches {_MATCHES_TYPE}",
    )


def _words(column: pa.Array) -> Words:
    return Texts.of(column).lower().words(ALPHANUMERIC)


@cache
def _hash_phrases(listed: str) -> list[list[int]]:
    words = _words(pa.array(listed.split(",")))
    hashes = words.hashes().tolist()
    return [
        hashes[start:stop] for start, stop in pairwise(words.offsets) if start < stop
    ]


def _find_phrase(phrase: list[int], words: list[int]) -> range | None:
    starts = (start for start, word in enumerate(words) if word == phrase[0])
    return next(
        (
            range(pos, pos + len(phrase))
            for pos in starts
            if words[pos : pos + len(phrase)] == phrase
        ),
        None,
    )


def _scan(
    by_seed: dict[int, list[tuple[_CompiledTemplate, int]]], docs: pa.RecordBatch
) -> Columns:
    words = _words(docs["text"])
    text_starts = Texts.of(docs["text"]).offsets
    hashes = words.hashes()
    seed_hits = np.flatnonzero(pc.is_in(hashes, pa.array(list(by_seed), pa.uint64())))
    matches = [[] for _ in range(len(docs))]
    hit_offsets = np.searchsorted(seed_hits, words.offsets)
    for doc_idx in np.flatnonzero(np.diff(hit_offsets)):
        doc_hits, base = (
            seed_hits[hit_offsets[doc_idx] : hit_offsets[doc_idx + 1]],
            text_starts[doc_idx],
        )
        vocabulary = set(
            np.unique(
                hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            ).tolist()
        )
        candidates = {
            template.match(words, hashes, doc_idx, pos - seed)
            for word in vocabulary & by_seed.keys()
            for template, seed in by_seed[word]
            if template.marked_words <= vocabulary
            for pos in doc_hits[hashes[doc_hits] == word].tolist()
        }
        rebased = (
            match._replace(start=match.start - base, stop=match.stop - base)
            for match in candidates - {None}
        )
        matches[doc_idx] = _select_non_overlapping(sorted(rebased))
    return {"doc_id": docs["doc_id"], "matches": matches}


def _select_non_overlapping(matches: Iterable[Match]) -> list[Match]:
    ranked = sorted(
        matches, key=lambda match: (-match.support, match.start, match.license)
    )
    selected = []
    covered = bytearray(max((match.stop for match in ranked), default=0))
    for match in ranked:
        if not any(covered[match.start : match.stop]):
            covered[match.start : match.stop] = b"\1" * (match.stop - match.start)
            selected.append(match)
    return selected
