"""Tests for markdown depth optimization and new product forecasts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import MARKDOWN
from shelfcast.operators import markdown, new_products
from shelfcast.operators.markdown import ClearancePolicy
from shelfcast.plans.forecasts import new_sku_forecast
from shelfcast.plans.inputs import Inputs
from shelfcast.plans.promotions import markdown_depth
from shelfcast.sources.schemas import RISK
from tests.comparison import run_sql_definition, run_sql
from tests.shops import create_df, product, make_sale, write_inputs

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

RESPONSE_SCHEMA = "category string, skus long, slope double, intercept double"


def overstocked(spark, **stock_and_category):
    rows = [
        product(
            sku,
            category=category,
            stock_on_hand=stock,
            forecast_6w_units=60,
            action=MARKDOWN,
        )
        for sku, (stock, category) in stock_and_category.items()
    ]
    return create_df(spark, RISK, rows)


def run_markdown_depth(spark, risk_df, response_rows, **policy_kwargs):
    promotions_df = create_df(spark, "discount_pct double", [(30.0,)])
    return markdown.optimize_markdown_depth(
        risk_df,
        create_df(spark, RESPONSE_SCHEMA, response_rows),
        promotions_df,
        ClearancePolicy(**policy_kwargs),
    )


def test_markdowns_match_hand_calculated_values(spark):
    # Twelve-week demand is 120 units at full price, plus 6 units per percentage point of discount.
    stock = {"fits": 180, "exact": 240, "deep": 510, "glut": 900}
    risk_df = overstocked(
        spark,
        borrows=(241, "Garden"),
        **{sku: (units, "Pantry") for sku, units in stock.items()},
    )
    recommendations_df = run_markdown_depth(
        spark, risk_df, [("Pantry", 10, 0.025, 0.5), ("Garden", 10, -0.01, 1.0)]
    ).select(
        "sku_id",
        F.round("needed_discount_pct", 2),
        *[
            "advice",
            "discount_pct",
            "leftover_units",
            "margin_loss",
            "below_cost",
            "beyond_experience",
        ],
    )
    assert {row[0]: row[1:] for row in recommendations_df.collect()} == {
        "fits": (0, "clears_surplus", 0, 0, 0, False, False),
        "exact": (10, "clears_surplus", 10, 0, 180, False, False),
        "borrows": (10.17, "clears_surplus", 15, 0, 271.5, False, False),
        "deep": (55, "clears_surplus", 55, 0, 2475, True, True),
        "glut": (120, "least_loss", 40, 480, 1440, False, True),
    }


def test_discount_is_capped_at_max_discount_pct(spark):
    risk_df = overstocked(spark, just=(250, "Pantry"), deep=(510, "Pantry"))
    rows = run_markdown_depth(
        spark, risk_df, [("Pantry", 10, 0.025, 0.5)], max_discount_pct=12
    ).collect()
    assert sorted((row.advice, row.discount_pct) for row in rows) == [
        ("clears_surplus", 12),
        ("least_loss", 12),
    ]


def test_recommends_no_discount_without_discount_response_data(spark):
    row = run_markdown_depth(
        spark, overstocked(spark, glut=(900, "Pantry")), []
    ).first()
    assert (row.needed_discount_pct, row.advice, row.discount_pct) == (
        None,
        "least_loss",
        0,
    )


@pytest.mark.parametrize("shop", ["medium_chain", "messy_shop"])
def test_selects_smallest_clearing_discount_or_minimizes_loss(spark, request, shop):
    folder = request.getfixturevalue(shop)
    risk_by_sku = {
        row["sku_id"]: row
        for row in run_sql_definition(folder, "risk_scores").to_pylist()
        if row["action"] == MARKDOWN
    }
    recommendations = markdown_depth(spark, folder).collect()
    discount_steps = range(0, 61, 5)
    assert sorted(row.sku_id for row in recommendations) == sorted(risk_by_sku)
    for row in recommendations:
        forecast = risk_by_sku[row.sku_id]["forecast_6w_units"]
        surplus = row.stock_on_hand - forecast
        units = {
            pct: 2 * forecast * (1 + row.lift_per_point * pct) for pct in discount_steps
        }
        clearing_pcts = [pct for pct in discount_steps if units[pct] >= surplus]
        min_loss_pct = min(
            discount_steps,
            key=lambda pct: units[pct] * pct + (surplus - units[pct]) * 100,
        )
        assert (row.discount_pct, row.advice == "clears_surplus") == (
            min(clearing_pcts, default=min_loss_pct),
            bool(clearing_pcts),
        )


def test_new_product_forecast_uses_closest_active_peer_group(spark, tmp_path):
    peers = {f"tin{n}": ("Tins", 8) for n in range(100)} | {
        f"seed{n}": ("Seeds", 80) for n in range(100)
    }
    products = [
        product(sku, subcategory=subcategory) for sku, (subcategory, _) in peers.items()
    ] + [
        product("discontinued"),
        product("new_tin"),
        product("new_seed", subcategory="Seeds"),
        product("dear_seed", subcategory="Seeds", unit_price=900.0),
        product("oddity", category=None, subcategory=None, unit_price=None),
    ]
    sales = [make_sale(sku, 40, units) for sku, (_, units) in peers.items()]
    sales += [make_sale("discontinued", 0)]
    forecast = new_sku_forecast(
        spark, write_inputs(tmp_path, sales_transactions=sales, sku_master=products)
    ).collect()

    assert len(forecast) == 4 * 6
    assert {row.sku_id: (row.peer_level, row.peer_skus) for row in forecast} == {
        "new_tin": ("price_band", 100),
        "new_seed": ("price_band", 100),
        "dear_seed": ("subcategory", 100),
        "oddity": ("range", 200),
    }
    # With 100 identical peers, each level shrinks 1/11 of the way toward its parent estimate (5.5 at the top level).
    expected = {
        "new_tin": 1 + 4.5 / 11**2,
        "new_seed": 10 - 4.5 / 11**2,
        "dear_seed": 10 - 4.5 / 11,
        "oddity": 5.5,
    }
    assert {row.sku_id: row.forecast_units for row in forecast} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("active_weeks", "mean"), [(26, 100 / 200), (8, 100)])
def test_peer_mean_gives_full_weight_to_high_selling_outlier(
    spark, tmp_path, active_weeks, mean
):
    idle_skus = [f"idle{i}" for i in range(199)]
    sales = [make_sale("hit", 40, 800), *(make_sale(sku, 20) for sku in idle_skus)]
    folder = write_inputs(
        tmp_path,
        sales_transactions=sales,
        sku_master=map(product, ["new", "hit", *idle_skus]),
    )
    assert [
        row.forecast_units
        for row in new_sku_forecast(spark, folder, active_weeks).collect()
    ] == [mean] * 6


def test_new_sku_forecast_covers_exactly_the_unsold_skus(cluster_like, messy_shop):
    unsold_skus = run_sql(
        messy_shop,
        "SELECT sku_id FROM sku_master ANTI JOIN sales_transactions USING (sku_id)",
    )
    forecast = new_sku_forecast(cluster_like, messy_shop).collect()
    assert sorted(row.sku_id for row in forecast) == sorted(
        unsold_skus["sku_id"].to_pylist() * 6
    )
    assert all(row.forecast_units > 0 for row in forecast)


def test_peer_forecast_beats_zero_baseline_on_holdout_skus(spark, medium_chain):
    inputs = Inputs(spark, medium_chain)
    is_holdout = F.pmod(F.hash("sku_id"), F.lit(4)) == 0
    train_inputs = inputs.only_sales(~is_holdout)
    forecast_df = new_products.forecast_new_products(
        train_inputs.history().drop_last(6), train_inputs.raw_sales
    )
    actual_df = (
        inputs.history()
        .by_week()
        .select("sku_id", F.col("date").alias("forecast_week"), "quantity")
    )
    totals = (
        forecast_df.join(actual_df, ["sku_id", "forecast_week"])
        .where(is_holdout)
        .groupBy("sku_id")
        .sum()
        .toPandas()
    )
    predicted = totals["sum(forecast_units)"]
    actual = totals["sum(quantity)"]

    assert np.mean((predicted - actual) ** 2) < np.mean(actual**2)
    assert 1 / 1.5 < predicted.sum() / actual.sum() < 1.5
