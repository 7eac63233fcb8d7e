"""Tests for the configuration LP, tokenization, and the round trip between texts and packed sequences."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import configurations, jobs, tokens
from shelfcast.llm.configurations import (
    OPTIMALITY_GAP,
    Knapsack,
    best_fit,
    filled,
    plan_sequences,
    round_down,
    solve_fractional,
)
from shelfcast.llm.packing import assemble_sequences, pack_pieces
from shelfcast.llm.tokens import (
    TOKEN_DTYPE,
    TextEncoder,
    WordEncoder,
    tokenize_to_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpora import row_multiset, create_df, edge_case_texts, random_text

FRAGMENTS = [
    *"aZÉßİΣ語😀7.,!?'<|> \t\n\xa0\x1c\u0301\u030c",
    "J",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]

# Piece counts by length for which greedily filling each sequence is far from optimal.
HARD_LENGTH_COUNTS = {441: 6000, 740: 6000, 813: 5000, 1231: 9000, 1237: 4000}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILENAME))


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, ids[start : start + capacity]


def count_packed_pieces(plan, capacity):
    counts = np.zeros(capacity + 1)
    for pieces, n_sequences in plan.items():
        assert 0 < filled(pieces) <= capacity
        for length, count in pieces:
            counts[length] += count * n_sequences
    return counts


def assert_gapless(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return len(end_offsets)


def build_length_histogram(counts):
    return np.bincount(list(counts), list(counts.values()), minlength=2049).astype(
        np.int64
    )


def exact_optimum(counts):
    """Compute the exact LP optimum by enumerating the vertices of its dual over all configurations."""
    lengths = np.array(list(counts))
    demand = np.array(list(counts.values()))
    candidates = np.array(
        list(product(*(range(2048 // length + 1) for length in lengths)))
    )
    maximal_configs = candidates[
        (candidates @ lengths <= 2048) & (candidates @ lengths > 2048 - lengths.min())
    ]
    constraints = np.vstack([maximal_configs, -np.eye(len(lengths))])
    bounds = np.append(np.ones(len(maximal_configs)), np.zeros(len(lengths)))
    bases = np.array(list(combinations(range(len(constraints)), len(lengths))))
    bases = bases[np.abs(np.linalg.det(constraints[bases])) > 0.5]
    vertices = np.linalg.solve(constraints[bases], bounds[bases][..., None])[..., 0]
    return (
        vertices[(vertices @ constraints.T <= bounds + 1e-9).all(axis=1)] @ demand
    ).max()


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=12))
def test_knapsack_fill_is_optimal(prices):
    knapsack = Knapsack(np.array([0, *prices], float))
    best_values = [0]
    for capacity in range(1, len(prices) + 1):
        best_values.append(
            max(
                knapsack.prices[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
        pieces = knapsack.fill(capacity)
        assert (
            sum(pieces) <= capacity
            and knapsack.prices[pieces].sum() == best_values[capacity]
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=12))
def test_candidate_sequences_stay_near_optimal_as_prices_decrease(prices):
    knapsack = Knapsack(np.array([0, *prices], float))
    n_candidates = 0
    for n_candidates, (pieces, value) in enumerate(knapsack.nearly_best(0.75), start=1):
        assert (
            filled(pieces) <= len(prices)
            and value >= 0.749 * Knapsack(knapsack.prices).best[-1]
        )
        knapsack.prices[pieces[-1][0]] *= 0.5
    assert n_candidates


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=20)
)
def test_plan_matches_length_histogram(counts):
    demand = np.array([0, *counts])
    assert count_packed_pieces(
        solve_fractional(demand).sequences, len(counts)
    ) == pytest.approx(demand)
    assert (
        count_packed_pieces(plan_sequences(demand), len(counts)).tolist()
        == demand.tolist()
    )


@settings(deadline=None, max_examples=40, derandomize=True)
@given(
    st.dictionaries(
        st.integers(350, 2048), st.integers(1000, 10**6), min_size=1, max_size=3
    )
)
def test_fractional_solution_bounds_exact_optimum_within_optimality_gap(counts):
    solution = solve_fractional(build_length_histogram(counts))
    optimum = exact_optimum(counts)
    assert solution.is_within(OPTIMALITY_GAP)
    assert solution.lower_bound - 1e-3 <= optimum <= solution.sequences.total() + 1e-3


@settings(deadline=None, max_examples=40, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 1500), st.integers(1000, 10_000), min_size=2, max_size=6
    )
)
@example(HARD_LENGTH_COUNTS)
def test_best_fit_never_beats_plan_by_more_than_optimality_gap(counts):
    demand = build_length_histogram(counts)
    assert (
        plan_sequences(demand).total()
        <= (1 + OPTIMALITY_GAP) * best_fit(Counter(), demand.tolist()).total() + 1
    )


def test_price_updates_are_required_to_close_optimality_gap(monkeypatch, caplog):
    demand = build_length_histogram({267: 7000, 437: 2000, 643: 1000, 684: 5000})
    n_sequences = plan_sequences(demand).total()
    assert (
        not caplog.text
        and best_fit(Counter(), demand.tolist()).total() > 1.05 * n_sequences
    )
    monkeypatch.setattr(configurations, "STEP_PER_GAP", 0)
    monkeypatch.setattr(configurations, "MAX_PARTS", 2**12)
    assert (
        plan_sequences(demand).total() > 1.02 * n_sequences
        and "at least" in caplog.text
    )


def test_lp_finds_optimum_on_best_fit_decreasing_worst_case():
    demand = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert best_fit(Counter(), demand.tolist()).total() == 11_000
    assert (
        round_down(solve_fractional(demand).sequences, demand)[0].total()
        == plan_sequences(demand).total()
        == 9000
    )


def test_typical_lengths_pack_with_negligible_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.8, 200_000).astype(int) % 2048 + 1
    )
    assert (
        plan_sequences(np.bincount(lengths, minlength=2049)).total()
        <= 1.001 * lengths.sum() / 2048
    )


@settings(deadline=None, max_examples=500)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_word_encoder_matches_full_text_tokenization(tokenizer, text):
    encoded = WordEncoder(TextEncoder(tokenizer)).encode(text.encode())
    assert (
        np.frombuffer(encoded, TOKEN_DTYPE).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_word_cache_size_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    text_encoder = TextEncoder(tokenizer)
    text = f"{random_text(1, 300)} Word, Word".encode()
    word_encoder = WordEncoder(text_encoder)
    assert (
        word_encoder.encode(text) == text_encoder.encode(text)
        and len(word_encoder) <= 22
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(
            TextEncoder(
                Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
            )
        )


def test_sequences_contain_each_piece_exactly_once(spark, tokenizer):
    rows = edge_case_texts() * 2 + [
        (None, "a " * 63),
        (1, "a " * 64),
        (1, random_text(1, 20_000)),
    ]
    rows += [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(2, 40)]
    packed_df = pack_pieces(
        tokenize_to_pieces(
            create_df(spark, rows), resolve_tokenizer_path(jobs.TOKENIZER_FILENAME), 64
        ),
        64,
    )
    assert_gapless(packed_df.collect(), 64)
    unpacked = Counter(
        (doc_id, row.token_ids[4 * start : 4 * stop])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, (start, stop) in zip(row.doc_ids, pairwise([*row.offsets, 64]))
    )
    assert unpacked == Counter(
        (doc_id, ids.tobytes())
        for doc_id, *_, ids in expected_pieces(tokenizer, rows, 64)
    )


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces = spark.range(6).selectExpr(
        "3 AS length", "'own' AS rank", "id AS serial", "'old' AS offset"
    )
    packed_rows = pack_pieces(pieces, 6).collect()
    assert assert_gapless(packed_rows, 6) == 3
    assert {(row.rank, row.serial) for row in packed_rows} == {
        ("own", serial) for serial in range(6)
    }
    with pytest.raises(ValueError, match="6 pieces have no length between 1 and 2"):
        pack_pieces(pieces, 2)
    assert pack_pieces(jobs.checksummed_pieces(create_df(spark, []))).collect() == []


def test_job_packs_corpus_within_one_sequence_of_lower_bound(
    spark, small_chain, small_corpus, tokenizer
):
    result = jobs.best_fit_packing(spark, small_chain)
    pieces = list(expected_pieces(tokenizer, small_corpus, 2048))
    expected = Counter((*piece_key, len(ids), crc32(ids)) for *piece_key, ids in pieces)
    assert (
        row_multiset(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        assert_gapless(result.collect(), 2048)
        <= math.ceil(sum(len(ids) for *_, ids in pieces) / 2048) + 1
    )
