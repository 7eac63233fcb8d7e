"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return ``(text index, template index)`` pairs of matching words, increasing in both indexes.

    Words that occur exactly once in each sequence are anchors, and their longest common subsequence is kept. The
    gaps between anchors are aligned the same way, since a word that is frequent overall is often unique within a
    gap. The common prefix and suffix of each gap are matched directly.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        for end, remainder in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_span
                and template_span
                and text[text_span[end]] == template[template_span[end]]
            ):
                pairs.append((text_span[end], template_span[end]))
                text_span, template_span = (
                    text_span[remainder],
                    template_span[remainder],
                )
        if not (text_span and template_span):
            continue
        word_index = _unique_words(template, template_span)
        matches = [
            (i, word_index[word])
            for word, i in _unique_words(text, text_span).items()
            if word in word_index
        ]
        if anchors := longest_increasing(matches):
            pairs += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in pairwise(bounds)
            ]
    return sorted(pairs)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by each pair's second element, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _unique_words(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    word_index = {}
    for i in span:
        word_index[words[i]] = None if words[i] in word_index else i
    return {word: i for word, i in word_index.items() if i is not None}
