"""Tests for the edit-distance join against a brute-force comparison. All product names are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import similarity
from shelfcast.operators.joins import join_in_tiles
from shelfcast.plans.quality import similar_product_names
from tests import shops

TEXTS_SCHEMA = "node long, text string"


def edits(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng, text, alphabet):
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def collect_similar_pairs(df, *args):
    pairs_df = similarity.find_similar_pairs(df, *args)
    return Counter(
        pairs_df.select(
            F.least("node", "other"), F.greatest("node", "other"), "distance"
        ).collect()
    )


@pytest.mark.parametrize(
    "max_edits, comparisons", [(2, 1), (2, 10**6), (1, 2), (3, 12)]
)
def test_finds_each_pair_once_regardless_of_block_splitting(
    spark, monkeypatch, max_edits, comparisons
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 20)
    rng = random.Random(max_edits)
    alphabet = "abé🛒"
    texts = [
        "".join(chars)
        for length in range(1, 4)
        for chars in product(alphabet[1:], repeat=length)
    ]
    texts += [
        "a" * 9,
        "ab" * 5,
        *("".join(rng.choices(alphabet, k=length)) for length in (5, 7, 12)),
    ]
    for _ in range(200):
        texts.append(add_typos(rng, rng.choice(texts[39:]), alphabet))
    rows = list(enumerate(sorted(set(texts))))
    distances = [
        (left_id, right_id, edits(left, right))
        for (left_id, left), (right_id, right) in combinations(rows, 2)
    ]
    expected = Counter(pair for pair in distances if pair[2] <= max_edits)
    assert (
        collect_similar_pairs(
            shops.create_df(spark, TEXTS_SCHEMA, rows), max_edits, comparisons
        )
        == expected
    )


def test_shared_words_do_not_cause_quadratic_comparisons(spark, monkeypatch):
    def spy_join_in_tiles(*args):
        candidate_counts.append(join_in_tiles(*args).count())
        return join_in_tiles(*args)

    def make_random_code():
        return "".join(rng.choices(string.ascii_lowercase, k=3))

    rng, candidate_counts = random.Random(1), []
    texts = [
        f"acme household products {make_random_code()} extra strong kitchen towel {make_random_code()}, family pack"
        for _ in range(2500)
    ]
    texts += [add_typos(rng, text, "xyz") for text in texts[:100]]
    df = shops.create_df(spark, TEXTS_SCHEMA, enumerate(sorted(set(texts))))
    monkeypatch.setattr(similarity, "join_in_tiles", spy_join_in_tiles)
    all_pairs_df = df.join(
        df.toDF("other", "other_text"), F.col("node") < F.col("other")
    )
    expected_df = all_pairs_df.select(
        "node", "other", F.levenshtein("text", "other_text", 2).alias("edits")
    )
    assert collect_similar_pairs(df) == Counter(
        expected_df.filter("edits >= 0").collect()
    )
    assert sum(candidate_counts) < 100 * len(texts)


def test_job_counts_duplicate_names_breaks_ties_and_groups_transitively(
    cluster_like, tmp_path
):
    names = [
        None,
        "",
        " \t\n",
        "CRÈME\r\n pot ",
        "crème pot",
        "Crème  Pot",
        "creme pot",
        "crème\xa0pot",
    ]
    names += [
        "ΟΔΟΣ",
        "οδος",
        "kettle",
        "kettles 1",
        "kettles",
        "kettles 123",
        "mettle",
        "🛒",
        "🛒🛒🛒",
    ]
    names = dict(
        zip(
            reversed(shops.SKUS),
            [*names, "x" * 3000, "x" * 1500 + "y" + "x" * 1500, "alone in the range"],
        )
    )
    normalized = {
        sku: re.sub("[ \t\r\n]+", " ", (name or "").lower()).strip(" ")
        for sku, name in names.items()
    }
    matches, groups = {sku: [] for sku in names}, {sku: {sku} for sku in names}
    for left, right in combinations(filter(normalized.get, normalized), 2):
        if (
            distance := edits(
                *(normalized[sku].replace("x" * 1490, "") for sku in (left, right))
            )
        ) <= 2:
            matches[left].append((distance, right))
            matches[right].append((distance, left))
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )

    folder = shops.write_inputs(
        tmp_path, sku_master=[shops.product(sku, sku_name=names[sku]) for sku in names]
    )
    assert sorted(similar_product_names(cluster_like, folder).collect()) == [
        (
            sku,
            len(matches[sku]),
            *min(matches[sku], default=(None, None))[::-1],
            min(groups[sku]),
            len(groups[sku]),
        )
        for sku in sorted(names)
    ]


def test_empty_sku_master_returns_no_rows(spark, tmp_path):
    assert similar_product_names(spark, shops.write_inputs(tmp_path)).collect() == []
