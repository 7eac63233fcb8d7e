"""Tests for inventory risk scoring and replenishment decisions."""

import random

import pytest

from shelfcast.config import RiskPolicy
from shelfcast.operators import forecasting, replenishment, risk, views
from shelfcast.sources.schemas import EXTRACTS
from tests.shops import create_df, make_demand_history

INVENTORY_SCHEMA = EXTRACTS["inventory_snapshot"]
FACTS_SCHEMA = (
    "sku_id string, stock_on_hand long, avg_weekly_demand double, forecast_6w_units double, "
    "unit_price double, cost_price double"
)

# Case name -> ((stock, weekly demand, forecast), expected scores) at a unit price of 10 and a cost of 6.
CASES = {
    "on the stockout threshold": ((20, 10, 60), (2, 0.5, 0, 0, "Reorder Now", 200, 0)),
    "on the overstock threshold": (
        (120, 10, 60),
        (12, 0, 1, 0.5, "Markdown / Clear", 0, 360),
    ),
    "both high": ((12, 8, 4), (1.5, 0.625, 2, 1, "Watch / Volatile", 200, 48)),
    "some exposure": ((30, 10, 60), (3, 0.25, 0, 0, "Healthy", 100, 0)),
    "dead stock": ((500, 0, 0), (99, 0, 0, 0, "Healthy", 0, 3000)),
    "no stock and no demand": ((0, 0, 0), (99, 0, 0, 0, "Healthy", 0, 0)),
    "cover above 99": ((300, 2, 12), (150, 0, 24, 1, "Markdown / Clear", 0, 1728)),
    "negative stock": ((-4, 2, 12), (-2, 1, 0, 0, "Reorder Now", 80, 0)),
}


@pytest.fixture(scope="module")
def facts(spark):
    return create_df(
        spark,
        FACTS_SCHEMA,
        [(name, *inputs, 10, 6) for name, (inputs, _) in CASES.items()],
    )


def test_risk_scores_match_expected_values(facts):
    rows = risk.with_risk_scores(facts).select("sku_id", *risk.SCORE_COLUMNS).collect()
    assert {row[0]: row[1:] for row in rows} == {
        name: scores for name, (_, scores) in CASES.items()
    }


def test_custom_policy_overrides_thresholds(facts):
    policy = RiskPolicy(target_weeks=6, threshold=0.4)
    row = (
        risk.with_risk_scores(facts, policy).filter("sku_id = 'some exposure'").first()
    )
    assert (row.action, row.sales_at_risk) == ("Reorder Now", 300)


def test_urgency_sort_ignores_monetary_value_and_breaks_ties_by_sku(facts):
    scores_df = risk.with_risk_scores(facts)
    expected = [
        "negative stock",
        "both high",
        "on the stockout threshold",
        "some exposure",
        "cover above 99",
    ]
    expected += ["on the overstock threshold", "dead stock", "no stock and no demand"]
    assert [row.sku_id for row in risk.sort_by_urgency(scores_df).collect()] == expected
    assert [row[:2] for row in views.worklist(scores_df, 3).collect()] == list(
        enumerate(expected[:3], 1)
    )


def test_views_handle_missing_category_column(facts):
    scores_df = views.fill_missing_labels(risk.with_risk_scores(facts))
    assert views.filter_category(scores_df, "Garden").count() == len(CASES)
    assert [
        tuple(row) for row in views.build_category_options(scores_df).collect()
    ] == [("All", 1)]


def test_scores_exactly_the_skus_in_inventory(spark):
    inventory_rows = [
        ("S1", "A", 3),
        ("S1", "A", 3),
        ("S2", "A", None),
        ("S1", "X", 5),
        ("S1", None, 9),
    ]
    inventory_df = create_df(spark, INVENTORY_SCHEMA, inventory_rows)
    outlook_df = risk.build_demand_outlook(
        make_demand_history(spark, A=[100] + [1] * 8, unstocked=[1] * 9)
    )
    scores = {
        row.sku_id: row for row in risk.score_risk(inventory_df, outlook_df).collect()
    }
    assert set(scores) == {"A", "X"}
    assert (scores["A"].stock_on_hand, scores["A"].avg_weekly_demand) == (6, 1)
    assert (scores["X"].category, scores["X"].unit_price, scores["X"].weeks_cover) == (
        None,
        0,
        99,
    )


def test_stockout_is_flagged_once_and_unmet_demand_is_not_backordered(spark):
    forecast_df = forecasting.moving_average_forecast(
        make_demand_history(spark, A=[4] * 4)
    )
    depletion_df = replenishment.project_stock_depletion(
        create_df(spark, INVENTORY_SCHEMA, [("S1", "A", 10)]), forecast_df
    ).orderBy("forecast_week")
    balances = [row[3:] for row in depletion_df.take(4)]
    assert balances == [
        (10, 6, 0, False),
        (6, 2, 0, False),
        (2, 0, 2, True),
        (0, 0, 4, False),
    ]


def test_store_transfers_match_unit_by_unit_greedy_allocation(spark):
    rng = random.Random(5)
    stores = [f"S{i}" for i in range(9)]
    rows = [
        (store, f"P{sku}", rng.randrange(-2, 8), rng.randrange(6))
        for sku in range(40)
        for store in stores
    ]
    expected = {}
    for sku in {row[1] for row in rows}:
        balances = sorted(
            (
                (max(stock, 0) - reorder_point, store)
                for store, row_sku, stock, reorder_point in rows
                if row_sku == sku
            ),
            key=lambda entry: (-abs(entry[0]), entry[1]),
        )
        sources = [store for balance, store in balances for _ in range(balance)]
        destinations = [store for balance, store in balances for _ in range(-balance)]
        for source, destination in zip(sources, destinations):
            expected[sku, source, destination] = (
                expected.get((sku, source, destination), 0) + 1
            )

    stores_df = create_df(spark, "store_id string", [(store,) for store in stores])
    transfers = replenishment.plan_store_transfers(
        create_df(spark, INVENTORY_SCHEMA, rows), stores_df
    ).collect()
    assert sorted(map(tuple, transfers)) == sorted(
        (*route, units) for route, units in expected.items()
    )
