"""Tests for frequent pairs against brute-force counts and trips against Spark session windows, on synthetic sales."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import baskets
from shelfcast.operators.joins import join_in_tiles
from shelfcast.operators.trips import shopping_trips
from tests.comparison import assert_same_rows
from tests.shops import create_df


@pytest.mark.parametrize(
    "session, min_baskets, large_basket", [("spark", 3, 4), ("cluster_like", 2, 9)]
)
def test_pair_counts_match_brute_force_with_large_baskets(
    request, session, min_baskets, large_basket
):
    rng = random.Random(min_baskets)
    skus = [f"P{number}" for number in range(40)]
    receipts = [
        sorted(rng.sample(skus, size))
        for size in [30, 25, 25, 12, 12, *rng.choices(range(1, 7), k=60)]
    ]
    lines = [
        (receipt_id, sku, 1)
        for receipt_id, basket in enumerate(receipts)
        for sku in basket
    ]
    sku_counts = Counter(sku for _, sku, _ in lines)
    pair_counts = Counter(
        pair for basket in receipts for pair in combinations(basket, 2)
    )

    sales = create_df(
        request.getfixturevalue(session),
        "receipt_id long, sku_id string, quantity long",
        lines * 2,
    )
    assert sorted(
        row[:5]
        for row in baskets.find_frequent_pairs(
            sales, min_baskets, large_basket
        ).collect()
    ) == sorted(
        (*pair, count, *map(sku_counts.get, pair))
        for pair, count in pair_counts.items()
        if count >= min_baskets
    )


def test_join_size_stays_linear_for_huge_placeholder_receipts(spark, monkeypatch):
    def record_join_size(*args):
        join_sizes.append(join_in_tiles(*args).count())
        return join_in_tiles(*args)

    join_sizes, n_products = [], 200_000
    # Each SKU appears on one placeholder receipt and on two small receipts shared with an adjacent SKU.
    receipt_expr = "explode(array(-1 - id div 20000, id div 2 * 2, id div 2 * 2 + 1)) AS receipt_id"
    sales = spark.range(n_products).selectExpr(
        receipt_expr, "string(id) AS sku_id", "1 AS quantity"
    )
    monkeypatch.setattr(baskets, "join_in_tiles", record_join_size)
    assert baskets.find_frequent_pairs(sales).groupBy(
        "baskets_both"
    ).count().collect() == [(3, n_products // 2)]
    assert join_sizes == [4 * n_products]


def test_tiled_join_spreads_skewed_key_across_partitions(cluster_like):
    left = cluster_like.range(300).selectExpr("0 AS key", "id AS ours")
    pairs = join_in_tiles(
        left,
        left.toDF("key", "theirs"),
        ["key"],
        (F.lit(10), F.lit(7)),
        ("ours", "theirs"),
    )
    assert pairs.distinct().count() == pairs.count() == 300**2
    assert (
        max(
            count
            for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
        )
        < 300**2 / 2
    )


@pytest.mark.parametrize("gap_minutes", [30, 7])
def test_trips_match_session_windows_with_skewed_customer(spark, gap_minutes):
    sales = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'guest', string(id % 20)) AS customer_id",
        "TIMESTAMP_NTZ '1969-12-20' + make_dt_interval(0, 0, pmod(hash(id), 40000)) AS sold_at",
        *(
            "id AS receipt_id",
            "'S1' AS store_id",
            "1L AS quantity",
            "2.50 AS total_value",
        ),
    )
    windows = sales.groupBy(
        "customer_id", F.session_window("sold_at", f"{gap_minutes * 60 - 1} seconds")
    ).agg(
        F.min("sold_at").alias("started_at"),
        F.max("sold_at").alias("ended_at"),
        F.count("*").alias("line_count"),
    )
    expected = windows.drop("session_window")
    assert_same_rows(
        shopping_trips(sales, gap_minutes).select(expected.columns), expected
    )
