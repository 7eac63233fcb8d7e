"""Tests for order budget allocation against exhaustive search, on synthetic products."""

import math
import random

import numpy as np
import pytest

from shelfcast.errors import InputError
from shelfcast.operators.budgeting import (
    compute_budget_frontier,
    allocate_order_budget,
    estimate_sale_probabilities,
)
from shelfcast.plans.inventory import budgeted_orders
from tests.comparison import run_sql_definition
from tests.shops import create_df

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

RISK_SCHEMA = "sku_id string, stock_on_hand long, forecast_6w_units double, unit_price double, cost_price double"


def demand_tail_probabilities(mean, stock, count):
    """Return the Poisson tail probabilities P(demand >= ``stock`` + k) for k from 1 to ``count``."""
    levels = np.arange(stock + count + int(mean + 12 * math.sqrt(mean)) + 60)
    pmf = np.exp(
        levels * math.log(mean)
        - mean
        - np.array([math.lgamma(level + 1) for level in levels])
    )
    return pmf[::-1].cumsum()[::-1][stock + 1 : stock + 1 + count]


def optimal_gain(products, budget):
    """Compute the maximum expected gain by dynamic programming over the budget. Requires integer costs."""
    best_gains = np.zeros(budget + 1)
    for _, stock, mean, price, cost in products:
        for probability in demand_tail_probabilities(
            mean, max(stock, 0), int(budget // cost)
        ):
            best_gains[int(cost) :] = np.maximum(
                best_gains[int(cost) :], best_gains[: -int(cost)] + price * probability
            )
    return best_gains[-1]


def random_products(count):
    rng = random.Random(count)
    means = rng.choices([0.01, 0.5, 3.0, 20.0, 150.0], k=count)
    return [
        (str(n), rng.randint(-2, 6), mean, rng.uniform(1, 9), rng.randint(1, 7))
        for n, mean in enumerate(means)
    ]


@pytest.mark.parametrize("budget", [0, 60, 900])
def test_allocation_is_within_one_unit_of_optimal(spark, budget):
    products = random_products(25)
    plan = allocate_order_budget(
        create_df(spark, RISK_SCHEMA, products), budget
    ).collect()
    assert len(plan) == 25 and sum(row.order_cost for row in plan) <= budget
    assert (
        -1e-6
        <= optimal_gain(products, budget) - sum(row.expected_gain for row in plan)
        <= 9
    )


def test_allocation_breaks_ties_by_sku_id_and_can_spend_exact_budget(
    spark, cluster_like
):
    tied_rows = [(sku, 0, 2.0, 5.0, 0.1) for sku in "ABCDE"]
    ineligible_rows = [
        ("free", 0, 2.0, 5.0, 0.0),
        ("idle", 0, 0.0, 5.0, 1.0),
        ("unpriced", 0, 2.0, 0.0, 1.0),
    ]
    for session, rows in (
        (spark, tied_rows + ineligible_rows),
        (cluster_like, ineligible_rows + tied_rows[::-1]),
    ):
        plan = allocate_order_budget(
            create_df(session, RISK_SCHEMA, rows), 0.7
        ).orderBy("sku_id")
        assert [(row.sku_id, row.order_units) for row in plan.collect()] == list(
            zip("ABCDE", [2, 2, 1, 1, 1])
        )


def test_huge_forecast_is_not_exploded_to_one_row_per_unit(spark):
    risk_df = create_df(spark, RISK_SCHEMA, [("A", 10, 1e8, 3.0, 2.0)])
    assert (
        estimate_sale_probabilities(
            risk_df.withColumnRenamed("stock_on_hand", "usable_stock")
        ).count()
        < 200_000
    )
    (row,) = allocate_order_budget(risk_df, 1e7 + 1).collect()
    assert (row.order_units, row.expected_gain) == (
        5_000_000,
        pytest.approx(15_000_000),
    )


def test_budget_frontier_points_achieve_optimal_gain(spark):
    products = random_products(25)
    points = (
        compute_budget_frontier(
            create_df(spark, RISK_SCHEMA, products), [0.5, 1, 3, 100]
        )
        .orderBy("min_yield")
        .collect()
    )
    assert points[0].budget > points[1].budget > points[2].budget > 0 and points[3] == (
        100,
        0,
        0,
        0,
        0,
    )
    assert all(
        point.expected_gain == pytest.approx(optimal_gain(products, int(point.budget)))
        for point in points
    )


def test_rejects_negative_budget(spark):
    with pytest.raises(InputError, match="budget must be 0 or more"):
        allocate_order_budget(create_df(spark, RISK_SCHEMA, []), -1)


@pytest.mark.parametrize("budget", [None, 1e12], ids=["default", "ample"])
def test_job_gain_is_close_to_fractional_knapsack_bound(
    spark, small_chain, tmp_path, budget
):
    plan = budgeted_orders(spark, small_chain, str(tmp_path), budget=budget).collect()
    budget = (
        budget
        or sum(
            run_sql_definition(small_chain, "replenishment_orders")[
                "order_cost"
            ].to_pylist()
        )
        / 2
    )
    risk_by_sku = {
        row["sku_id"]: row
        for row in run_sql_definition(small_chain, "risk_scores").to_pylist()
    }
    eligible_skus = [
        sku
        for sku in risk_by_sku
        if min(
            map(risk_by_sku[sku].get, ("forecast_6w_units", "unit_price", "cost_price"))
        )
        > 0
    ]
    assert sorted(row.sku_id for row in plan) == sorted(eligible_skus)
    assert spark.read.parquet(str(tmp_path / "budgeted_orders")).count() == len(plan)

    candidate_units = []
    for row in plan:
        price, cost = (
            risk_by_sku[row.sku_id]["unit_price"],
            risk_by_sku[row.sku_id]["cost_price"],
        )
        gains = price * demand_tail_probabilities(
            row.forecast_6w_units, row.usable_stock, row.order_units + 200
        )
        assert row[4:] == pytest.approx(
            (row.order_units * cost, gains[: row.order_units].sum(), budget), rel=1e-8
        )
        candidate_units += [(gain / cost, cost) for gain in gains]
    yields, costs = np.array(sorted(candidate_units, reverse=True)).T
    upper_bound = yields @ np.clip(budget - (costs.cumsum() - costs), 0, costs)
    assert sum(row.order_cost for row in plan) <= budget * (1 + 1e-9)
    assert sum(row.expected_gain for row in plan) >= upper_bound - max(
        risk_by_sku[sku]["unit_price"] for sku in eligible_skus
    )
