"""Tests for store assortment recommendations, on holdout weeks and on a synthetic chain with two store clusters."""

from collections import Counter, defaultdict

import pytest

from shelfcast.errors import InputError
from shelfcast.models.assortment import RangeSettings
from shelfcast.plans.analysis import store_range_gaps
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition, run_sql
from tests.shops import product, make_sale

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

STORE_SKU_PAIRS_SQL = """
    SELECT store_id, sku_id, bool_or(weeks_back > 9) AS before, bool_or(weeks_back <= 9) AS later
    FROM distinct_sales JOIN demand_calendar ON sale_week = date
    SEMI JOIN sku_master USING (sku_id) SEMI JOIN store_master USING (store_id)
    WHERE quantity > 0 GROUP BY ALL
"""


def write_two_store_clusters(folder, *extra_sales):
    """Write inputs for twelve stores, each selling its cluster's six SKUs except the one matching its store ID."""
    ids = [f"{cluster}{number}" for cluster in "AB" for number in range(6)]
    sales = [
        make_sale(sku, 0, store_id=store)
        for store in ids
        for sku in ids
        if sku[0] == store[0] and sku != store
    ]
    master_tables = {
        "sku_master": map(product, [*ids, "new"]),
        "store_master": [{"store_id": store} for store in ids],
    }
    return shops.write_inputs(
        folder, sales_transactions=[*sales, *extra_sales], **master_tables
    )


def test_recommendations_outperform_popularity_baseline(spark, medium_chain):
    upstream_tables = {
        name: run_sql_definition(medium_chain, name)
        for name in ("distinct_sales", "demand_calendar")
    }
    assortments = defaultdict(set)
    holdout_pairs = set()
    recommendations = defaultdict(list)
    for store, sku, sold_before, sold_later in zip(
        *run_sql(medium_chain, STORE_SKU_PAIRS_SQL, **upstream_tables)
        .to_pydict()
        .values()
    ):
        if sold_before:
            assortments[store].add(sku)
        if sold_later:
            holdout_pairs.add((store, sku))
    store_counts = Counter(sku for skus in assortments.values() for sku in skus)
    for row in sorted(store_range_gaps(spark, medium_chain).collect()):
        recommendations[row.store_id].append(row)

    assert recommendations.keys() == assortments.keys()
    baseline_hits = 0
    for store, rows in recommendations.items():
        candidates = sorted(
            store_counts.keys() - assortments[store],
            key=lambda sku: (-store_counts[sku], sku),
        )
        baseline_hits += sum((store, sku) in holdout_pairs for sku in candidates[:50])
        assert [row.gap_rank for row in rows] == list(
            range(1, len(candidates[:50]) + 1)
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.sku_id))
        assert len({row.sku_id for row in rows} & set(candidates)) == len(rows)
        assert all(
            row[4:]
            == (
                len(candidates),
                store_counts[row.sku_id],
                (store, row.sku_id) in holdout_pairs,
            )
            for row in rows
        )
    assert (
        sum(row.sold_later for rows in recommendations.values() for row in rows)
        > 1.5 * baseline_hits
    )


def test_recommends_skus_from_same_cluster_without_holdout_leakage(
    cluster_like, tmp_path
):
    ignored_sales = [
        make_sale("A0", 0, -1, store_id="A0"),
        make_sale("A1", 0, store_id="unlisted"),
        make_sale("unlisted", 9, store_id="A0"),
    ]
    holdout_sales = [
        make_sale("A0", 1, store_id="A0"),
        make_sale("B0", 5, store_id="A1"),
        make_sale("new", 9, store_id="A2"),
    ]
    without_holdout_df, with_holdout_df = (
        store_range_gaps(
            cluster_like,
            write_two_store_clusters(tmp_path / name, *sales),
            RangeSettings(rank=2),
        )
        for name, sales in (
            ("without", ignored_sales),
            ("with", ignored_sales + holdout_sales),
        )
    )
    assert_same_rows(
        with_holdout_df.drop("sold_later"), without_holdout_df.drop("sold_later")
    )
    rows = with_holdout_df.collect()
    assert len(rows) == 12 * 7 and all(
        (row.gap_rank == 1) == (row.sku_id == row.store_id) for row in rows
    )
    assert {(row.store_id, row.sku_id) for row in rows if row.sold_later} == {
        ("A0", "A0"),
        ("A1", "B0"),
    }


def test_requires_ten_weeks_of_history_and_returns_no_rows_for_unknown_skus(
    spark, tmp_path
):
    with pytest.raises(InputError, match="needs at least 10 weeks"):
        store_range_gaps(
            spark, write_two_store_clusters(tmp_path / "short", make_sale("A0", 8))
        )
    unknown_sku_dir = shops.write_inputs(
        tmp_path / "unlisted", sales_transactions=[make_sale("X", 0), make_sale("X", 9)]
    )
    assert store_range_gaps(spark, unknown_sku_dir).collect() == []
