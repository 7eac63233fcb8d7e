"""Tests for pooling stock and demand across products with near-duplicate names. All products are synthetic."""

import pytest

from shelfcast.config import HEALTHY, MARKDOWN, REORDER
from shelfcast.operators.double_listings import compare_pooled_actions
from shelfcast.operators.risk import with_risk_scores
from shelfcast.plans.inventory import double_listing_risk
from tests import shops

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def test_pools_stock_and_demand_across_duplicate_listings(spark, tmp_path):
    # SKU ID -> (name, stock on hand, weekly units sold).
    listings = {
        "A1": ("Oat flakes 500g", 2, 10),
        "A2": ("oat  Flakes 500 g", 58, 1),
        "B1": ("Garden hose", None, 10),
        "B2": ("Garden hoses", 5, 0),
        "C1": ("Teapot", 0, 10),
        "D1": (None, 0, 10),
        "D2": (None, 90, 0),
    }
    input_dir = shops.write_inputs(
        tmp_path,
        sku_master=[
            shops.product(sku) | {"sku_name": name}
            for sku, (name, _, _) in listings.items()
        ],
        sales_transactions=[
            shops.make_sale(sku, week, units)
            for sku, (*_, units) in listings.items()
            for week in range(8)
        ],
        inventory_snapshot=[
            {"sku_id": sku, "stock_on_hand": stock}
            for sku, (_, stock, _) in listings.items()
            if stock is not None
        ],
    )
    result_df = double_listing_risk(spark, input_dir).drop(
        "sku_name", "weeks_cover", "group_weeks_cover"
    )
    assert result_df.orderBy("sku_id").collect() == [
        ("A1", 2, "A1", 2, 10, REORDER, 60, 11, HEALTHY, True),
        ("A1", 2, "A2", 58, 1, MARKDOWN, 60, 11, HEALTHY, True),
        ("B1", 2, "B1", 0, 10, REORDER, 5, 10, REORDER, False),
        ("B1", 2, "B2", 5, 0, HEALTHY, 5, 10, REORDER, True),
    ]


def test_skewed_group_retains_all_members(cluster_like):
    products = cluster_like.range(30_000).selectExpr("string(id) AS sku_id", "id")
    groups = products.selectExpr("sku_id", "if(id % 3 = 0, '0', sku_id) AS group_id")
    groups = groups.selectExpr("*", "if(group_id = '0', 10000, 1) AS group_size")
    outlook = products.selectExpr(
        *(
            "sku_id",
            "sku_id AS sku_name",
            "id % 2 * 8 AS stock_on_hand",
            "1D AS avg_weekly_demand",
        ),
        *("6D AS forecast_6w_units", "10D AS unit_price", "6D AS cost_price"),
    )
    grouped_actions = compare_pooled_actions(with_risk_scores(outlook), groups).groupBy(
        "action", "group_action", "group_weeks_cover"
    )
    assert sorted(grouped_actions.count().collect()) == [
        (HEALTHY, HEALTHY, 4, 5000),
        (REORDER, HEALTHY, 4, 5000),
    ]
