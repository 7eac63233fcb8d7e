"""Test forecast reconciliation against a dense least-squares reference, using small synthetic hierarchies."""

import random
from itertools import product

import numpy as np
import pytest

from shelfcast.operators.hierarchy import reconcile
from shelfcast.plans.forecasts import coherent_forecast, coherent_forecast_backtest
from tests import shops
from tests.comparison import run_sql_definition

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

NODES_SCHEMA = (
    "depth int, category string, sku_id string, base_units double, squared_error double"
)


def build_dense_hierarchy(rows):
    """Return the leaf-to-node summing matrix and each node's base forecast, weight and reconciled forecast."""
    leaves = [row for row in rows if row.depth == 2]
    summing_matrix = np.array(
        [
            [node[1 : 1 + node.depth] == leaf[1 : 1 + node.depth] for leaf in leaves]
            for node in rows
        ],
        float,
    )
    base, errors, reconciled = np.array([row[3:] for row in rows]).T
    return summing_matrix, base, 1 / (1 + errors), reconciled


def fit_exponential_smoothing(series):
    fits = []
    for alpha in np.arange(1, 10) / 10:
        level, sse = series[0], 0.0
        for quantity in series[1:]:
            level, sse = (
                alpha * quantity + (1 - alpha) * level,
                sse + (quantity - level) ** 2,
            )
        fits.append((max(6 * level, 0), sse))
    return next(
        fit for fit in fits if fit[1] <= min(sse for _, sse in fits) * (1 + 1e-9)
    )


@pytest.mark.parametrize(
    "chain_units, chain_error",
    [(2.0, 0.0), (300.0, 50.0)],
    ids=["low_chain", "high_chain"],
)
def test_reconcile_matches_brute_force_nonnegative_least_squares(
    cluster_like, chain_units, chain_error
):
    rng = random.Random(1)
    nodes = [(0, "All", "All", chain_units, chain_error)]
    nodes += [
        (1, category, "All", units, 1.0)
        for category, units in (("A", 0.0), ("B", 9.0), ("All", 40.0))
    ]
    for i, category in enumerate(["A", "B", "All"] * 3):
        nodes.append(
            (
                2,
                category,
                f"P{i}",
                rng.choice([0, 1.0, 8, 30]),
                rng.choice([0, 3.0, 200]),
            )
        )
    summing_matrix, base, weights, reconciled = build_dense_hierarchy(
        reconcile(shops.create_df(cluster_like, NODES_SCHEMA, nodes)).collect()
    )

    def solve_least_squares(free_mask):
        return (summing_matrix * free_mask) @ np.linalg.lstsq(
            summing_matrix * free_mask * weights[:, None] ** 0.5, base * weights**0.5
        )[0]

    feasible = [
        units
        for units in map(solve_least_squares, product([0, 1], repeat=9))
        if units.min() > -1e-9
    ]
    assert reconciled == pytest.approx(
        min(feasible, key=lambda units: weights @ (units - base) ** 2), abs=1e-9
    )
    assert reconciled.min() >= 0 and (
        chain_units > 2 or np.count_nonzero(reconciled == 0) >= 3
    )


def test_reconcile_preserves_coherent_forecasts(spark):
    nodes = [
        (0, "All", "All", 7.5, 9.0),
        (1, "A", "All", 7.5, 2.0),
        (2, "A", "P", 7.5, 1.0),
        (2, "A", "Q", 0.0, 0.0),
    ]
    assert [
        row[-1]
        for row in sorted(
            reconcile(shops.create_df(spark, NODES_SCHEMA, nodes)).collect()
        )
    ] == [7.5, 7.5, 7.5, 0]


def test_coherent_forecast_covers_all_nodes_and_satisfies_kkt_conditions(
    spark, messy_shop, tmp_path
):
    rows = coherent_forecast(spark, messy_shop, str(tmp_path)).collect()
    panel = (
        run_sql_definition(messy_shop, "weekly_demand")
        .to_pandas()
        .fillna({"category": "Unknown"})
    )
    assert len(rows) == 1 + panel.category.nunique() + panel.sku_id.nunique()
    assert spark.read.parquet(str(tmp_path / "coherent_forecast")).count() == len(rows)
    for row in rows:
        node_demand = (
            panel,
            panel[panel.category == row.category],
            panel[panel.sku_id == row.sku_id],
        )[row.depth]
        assert row[3:5] == pytest.approx(
            fit_exponential_smoothing(
                node_demand.groupby("date").quantity.sum().tolist()
            ),
            abs=1e-9,
        )

    summing_matrix, base, weights, reconciled = build_dense_hierarchy(rows)
    leaf_forecasts = reconciled[[row.depth == 2 for row in rows]]
    gradient = summing_matrix.T @ (weights * (reconciled - base))
    assert (
        reconciled == pytest.approx(summing_matrix @ leaf_forecasts)
        and leaf_forecasts.min() >= 0
    )
    assert (
        gradient.min() > -1e-12 and np.abs(gradient[leaf_forecasts > 0]).max() < 1e-12
    )


def test_backtest_scores_forecasts_fitted_on_training_weeks(spark, tmp_path):
    rng = random.Random(2)
    products = [
        shops.product(sku, category=sku[0]) for sku in ("A1", "A2", "B1", "B2", "B3")
    ]
    weekly_sales = [
        [
            shops.make_sale(row["sku_id"], week, rng.randrange(week + 3))
            for row in products[:4]
        ]
        for week in range(20)
    ]
    full_dir, train_dir = (
        shops.write_inputs(
            tmp_path / str(num_weeks),
            sales_transactions=sum(weekly_sales[:num_weeks], []),
            sku_master=products,
        )
        for num_weeks in (20, 14)
    )
    rows = sorted(coherent_forecast(spark, train_dir).collect())
    summing_matrix, base, _, reconciled = build_dense_hierarchy(rows)
    actual = summing_matrix @ [
        *np.sum(
            [[sale["quantity"] for sale in week] for week in weekly_sales[14:]], axis=0
        ),
        0,
    ]
    errors = {
        "own": base - actual,
        "bottom_up": summing_matrix @ base[3:] - actual,
        "coherent": reconciled - actual,
    }

    scores = coherent_forecast_backtest(spark, full_dir).collect()
    assert len(scores) == 9
    for depth, method, *metrics in scores:
        depth_mask = np.array([row.depth == depth for row in rows])
        error = errors[method][depth_mask]
        units_sold = actual[depth_mask].sum()
        assert metrics == pytest.approx(
            [len(error), 100 * abs(error).sum() / units_sold, np.mean(error**2) ** 0.5]
        )


def test_empty_input_returns_only_root_node(spark, tmp_path):
    assert coherent_forecast(spark, shops.write_inputs(tmp_path)).collect() == [
        (0, "All", "All", 0, 0, 0)
    ]
