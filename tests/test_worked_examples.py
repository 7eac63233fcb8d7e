"""Check jobs against hand-calculated results on small inputs, including boundary cases. All data is synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from shelfcast.catalog import all_jobs
from shelfcast.config import HEALTHY, MARKDOWN, REORDER
from tests.shops import day, product, make_stock_reading, make_sale, write_inputs

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


class Example(NamedTuple):
    """A job's input tables and its expected output rows after applying the ``where`` filter."""

    tables: dict
    rows: list[tuple]
    where: str = "true"
    columns: tuple[str, ...] = ("*",)


def sunday(week):
    return day(7 * week + 6)


def make_weekly_sales(sku, quantities, **overrides):
    return [
        make_sale(sku, week, quantity, **overrides)
        for week, quantity in enumerate(quantities)
    ]


def make_sale_on_day(sku, day_offset, quantity=1, delay=0, **overrides):
    sold_at = datetime.combine(day(day_offset), time(12))
    return (
        make_sale(
            sku,
            0,
            quantity,
            sold_at=sold_at,
            posted_at=sold_at + timedelta(seconds=delay),
        )
        | overrides
    )


def stock(sku, units, store="S1", reorder_point=None, safety_stock=None):
    levels = {
        "stock_on_hand": units,
        "reorder_point": reorder_point,
        "safety_stock": safety_stock,
    }
    return {"sku_id": sku, "store_id": store} | levels


def make_promotion(
    promo_id,
    start_day,
    end_day,
    target_type="All",
    target_value=None,
    discount_pct=10.0,
):
    dates = {
        "start_date": day(start_day),
        "end_date": None if end_day is None else day(end_day),
    }
    target = {"target_type": target_type, "target_value": target_value}
    return {"promo_id": promo_id, "discount_pct": discount_pct} | dates | target


def shop(sales, products=(product("A"),), **tables):
    return {"sales_transactions": sales, "sku_master": products} | tables


SECONDS_PER_DAY = 86_400

TWO_CATEGORIES = [
    product("A"),
    product("B", category=None, subcategory=None, brand=None, cost_price=None),
]

QUALITY_INPUTS = shop(
    [
        *[make_sale("A", 0, 2, promo_id="NO_PROMO")] * 3,
        make_sale("A", 0, -1, sold_at=None),
        make_sale(None, 1, 4),
        make_sale("a ", 1, 5, promo_id="M9"),
    ],
    store_master=[{"store_id": "S1"}],
    inventory_snapshot=[stock("A", 1, "S9"), stock("A", 1, "S9"), stock("X", 1, None)],
)

QUALITY_EXAMPLES = {
    "sales_column_profile": Example(
        QUALITY_INPUTS,
        [
            ("sku_id", 6, 1, 2, 4, None, 1),
            ("quantity", 6, 0, 4, 3, 1, None),
            ("channel", 6, 6, 0, 0, None, 0),
        ],
        "column_name IN ('sku_id', 'quantity', 'channel')",
    ),
    "orphan_keys": Example(
        QUALITY_INPUTS,
        [
            ("sales_transactions", "sku_id", "a ", 1),
            ("sales_transactions", "promo_id", "M9", 1),
            ("inventory_snapshot", "store_id", "S9", 2),
            ("inventory_snapshot", "sku_id", "X", 1),
        ],
    ),
    "demand_reconciliation": Example(
        QUALITY_INPUTS,
        [
            ("repeat", 2, 4, 40),
            ("no_date", 1, -1, -10),
            ("no_sku", 1, 4, 40),
            ("unknown_sku", 1, 5, 50),
            ("in_demand_table", 1, 2, 20),
        ],
    ),
    "sku_id_repairs": Example(
        shop(
            [make_sale("a ", 0, 5)] * 2 + [make_sale(" B", 0), make_sale("C", 0)],
            [product(sku) for sku in "ABb"],
        ),
        [("a ", "A", 1, 5, 50)],
    ),
    "master_data_faults": Example(
        shop(
            [],
            [
                product("A", cost_price=10.0),
                product("B", category=None, unit_price=0.0),
            ],
            inventory_snapshot=[
                stock("A", 0, "S1", 2, 2),
                stock("A", -1, "S1", 2, 3),
                *[stock("A", None, None)] * 2,
            ],
        ),
        [
            *[
                ("A", "repeated_store", 2),
                ("A", "negative_stock", 1),
                ("A", "safety_above_reorder", 1),
            ],
            ("A", "missing_stock", 2),
            *[
                ("B", fault, 1)
                for fault in (
                    "missing_category",
                    "missing_price",
                    "cost_above_price",
                    "not_stocked",
                )
            ],
        ],
    ),
    "line_value_mismatches": Example(
        shop(
            [
                make_sale("A", 0, 1, unit_price=9.995),
                make_sale("A", 1, 2, discount_pct=25.0, total_value=Decimal(15)),
                *[make_sale("A", 2, -2, discount_pct=25.0, sold_at=None)] * 2,
                make_sale("A", 3, 1, unit_price=None),
            ]
        ),
        [(None, 2, "S1", "A", -2, 10, 25, -20, -15, -5)],
    ),
    "store_feed_quality": Example(
        shop(
            [
                *[make_sale_on_day("A", 0, delay=-10)] * 2,
                make_sale_on_day("A", 0, delay=20),
                make_sale_on_day("A", 6, delay=43_199),
                make_sale_on_day("A", 6, 7, delay=43_200),
                make_sale_on_day("A", 0, sold_at=None, store_id=None),
            ]
        ),
        [
            ("S1", "2020-11", 5, 1, 0, 1, 7, 21_609.5, 43_200),
            ("Unknown", "2020-11", 1, 0, 1, 0, 0, None, None),
        ],
    ),
    "posting_completeness": Example(
        shop(
            [
                make_sale_on_day("A", 7, delay=-SECONDS_PER_DAY),
                make_sale_on_day("A", 0),
                make_sale_on_day("A", 6, 2, SECONDS_PER_DAY),
                make_sale_on_day("A", 0, 3, 21 * SECONDS_PER_DAY),
            ]
        ),
        [(0, 2, 2, 20, 0.5), (1, 1, 2, 20, 0.75), (3, 1, 3, 30, 1)],
    ),
    "store_sales_gaps": Example(
        shop(
            [
                *[
                    make_sale_on_day("A", 0, store_id=None),
                    make_sale_on_day(None, 9, store_id="X"),
                ],
                *[
                    make_sale_on_day("A", 2),
                    make_sale_on_day("A", 3),
                    make_sale_on_day("A", 5, -1),
                ],
            ],
            store_master=[
                {"store_id": "S1"},
                {"store_id": "S2", "opening_date": day(9)},
                {"store_id": "S3", "opening_date": day(10)},
            ],
        ),
        [
            ("S1", day(0), day(1), 2),
            ("S1", day(4), day(4), 1),
            ("S1", day(6), day(9), 4),
            ("S2", day(9), day(9), 1),
        ],
    ),
}

ANALYSIS_INPUTS = shop(
    [
        *[make_sale_on_day("A", 0, 5, customer_id="C1", receipt_id=1)] * 2,
        make_sale_on_day("A", 60, -1, customer_id="C1", receipt_id=2, promo_id="M1"),
        make_sale_on_day(
            "A", 61, 8, customer_id="C1", receipt_id=3, promo_id="NO_PROMO"
        ),
        make_sale_on_day("B", 0, 12, store_id="S2", receipt_id=None),
    ],
    TWO_CATEGORIES,
    customer_master=[{"cust_id": "C1", "segment": "Gold"}],
    store_master=[{"store_id": store} for store in ("S1", "S2", "S3")],
)

ANALYSIS_EXAMPLES = {
    "product_margin_rollup": Example(
        ANALYSIS_INPUTS,
        [
            (0, "All", "All", "All", 24, 1, 240, 120, 72, 0.6),
            (3, "Pantry", "Tins", "A", 12, 1, 120, 120, 72, 0.6),
            (3, "Unknown", "Unknown", "B", 12, 0, 120, 0, 0, None),
        ],
        "depth IN (0, 3)",
    ),
    "store_performance": Example(
        ANALYSIS_INPUTS,
        [
            ("S1", None, "Unknown", 3, 1, 3, 12, 120, 40, 1),
            ("S2", None, "Unknown", 0, 0, 1, 12, 120, None, 1),
            ("S3", None, "Unknown", 0, 0, 0, 0, 0, None, 3),
        ],
    ),
    "customer_segment_sales": Example(
        ANALYSIS_INPUTS,
        [
            (2020, "Gold", 1, 0, 1, 50, 0),
            (2020, "Anonymous", 0, 0, 0, 120, 0),
            (2021, "Gold", 1, 1, 2, 70, -10),
        ],
    ),
    "category_growth": Example(
        shop(
            [
                make_sale_on_day("A", 0, 4),
                make_sale_on_day("A", 30, 5),
                make_sale_on_day("A", 95, 1),
                make_sale_on_day("A", 370, 6),
            ]
        ),
        [
            ("Pantry", "2020-11", 40, 40, None, None),
            ("Pantry", "2020-12", 50, 90, 25, None),
            ("Pantry", "2021-01", 0, 0, -100, None),
            ("Pantry", "2021-02", 10, 10, None, None),
            ("Pantry", "2021-11", 60, 70, None, 50),
        ],
        "month <= '2021-02' OR month >= '2021-11'",
    ),
    "category_seasonality": Example(
        shop(
            [
                make_sale_on_day("A", 28, 6),
                make_sale_on_day("A", 29, 8),
                make_sale_on_day("A", 35, 2),
            ]
        ),
        [
            ("Pantry", "weekday", 1, 2, 8, 2),
            ("Pantry", "weekday", 2, 1, 8, 4),
            *[("Pantry", "weekday", weekday, 1, 0, 0) for weekday in range(3, 8)],
            ("Pantry", "month", 11, 1, 6, 3),
            ("Pantry", "month", 12, 7, 10, 5 / 7),
        ],
    ),
    "sku_abc_classes": Example(
        shop(
            [make_sale(sku, 0, units) for sku, units in zip("ABCE", (80, 15, 5, -9))],
            [product(sku) for sku in "ABCDE"],
        ),
        [
            ("A", 800, 1, 0.8, "A"),
            ("B", 150, 2, 0.95, "B"),
            ("C", 50, 3, 1, "C"),
            ("D", 0, 4, 1, "C"),
            ("E", -90, 5, 1, "C"),
        ],
    ),
    "unexplained_returns": Example(
        shop(
            [
                make_sale_on_day("A", 0, customer_id="C1", store_id="S2"),
                *[
                    make_sale_on_day("A", day_offset, -1, customer_id="C1")
                    for day_offset in (10, 10, 90, 91)
                ],
                make_sale_on_day("A", 10, -3),
            ]
        ),
        [("S1", 2, 1, 1, 10, 50, 1 / 3)],
    ),
    "shopping_trips": Example(
        shop(
            [
                make_sale(
                    "A",
                    0,
                    customer_id="C1",
                    receipt_id=minute_offset,
                    sold_at=datetime(2021, 1, 1) + timedelta(minutes=minute_offset),
                )
                for minute_offset in (-40, -11, 18, 48, 3000)
            ]
        ),
        [(1, 3, True, None), (2, 1, False, 0), (3, 1, False, 2)],
        columns=("trip_no", "line_count", "several_receipts", "days_since_previous"),
    ),
    "products_bought_together": Example(
        shop(
            [
                make_sale(sku, receipt)
                for receipt, basket in enumerate(["ABCDE", "ABCD", "AAB", "AD", "C"])
                for sku in basket
            ]
            + [make_sale("B", 4, -1), make_sale("B", 4, receipt_id=None)]
        ),
        [("A", "B", 3, 4, 3, 0.75, 1, 1.25), ("A", "D", 3, 4, 3, 0.75, 1, 1.25)],
    ),
}

PROMOTION_INPUTS = shop(
    [
        make_sale_on_day("A", 0, 7, promo_id="M1"),
        make_sale_on_day("A", 7, 5, promo_id="M1"),
        make_sale_on_day("A", 9, 4, promo_id="M1"),
        make_sale_on_day("B", 9, 1, promo_id="M1"),
        make_sale_on_day("X", 9, 1, promo_id="M1"),
        make_sale_on_day("A", 9, 1, promo_id="M1", sold_at=None),
        make_sale_on_day("A", 10, 12, promo_id="reversed"),
        make_sale_on_day("B", 10, -1, promo_id="M9"),
    ],
    TWO_CATEGORIES,
    promotions=[
        make_promotion("M1", 7, 9, "Brand", "Acme", 35.0),
        make_promotion("M2", 9, 10, "SKU", "A", None),
        make_promotion("reversed", 10, 9),
        make_promotion("endless", 0, None, "Aisle"),
    ],
)

PROMOTION_EXAMPLES = {
    "promo_use_audit": Example(
        PROMOTION_INPUTS,
        [
            ("M1", "outside_dates", 1, 7, 70),
            ("M1", "valid", 2, 9, 90),
            *[
                ("M1", audit_status, 1, 1, 10)
                for audit_status in ("wrong_target", "unknown_sku", "undated")
            ],
            ("reversed", "outside_dates", 1, 12, 120),
            ("M9", "unknown_promo", 1, -1, -10),
        ],
    ),
    "promo_week_features": Example(
        PROMOTION_INPUTS,
        [
            ("A", sunday(1), 2, 4, 35),
            *[
                (sku, sunday(week), 0, 0, 0)
                for sku in "AB"
                for week in range(8)
                if (sku, week) != ("A", 1)
            ],
        ],
    ),
    "promo_uplift": Example(
        PROMOTION_INPUTS,
        [
            ("M1", 1, 3, 7, 9, 7, 3),
            ("M2", 1, 2, 9, 16, 12, 6),
            ("reversed", 2, 0, 0, 0, 0, None),
            ("endless", 0, 0, 0, 0, 0, None),
        ],
    ),
    # SKU A sells 0.5x its weekly mean with no discount, and 1.5x with a 35% discount on four of seven days.
    "discount_response": Example(PROMOTION_INPUTS, [("Pantry", 1, 2, 10, 0.05, 0.5)]),
}

FORECAST_EXAMPLES = {
    "rolling_origin_backtest": Example(
        shop(make_weekly_sales("A", [4, 4, 4, 4, 8, 4, 4, 4, 2, 0]), TWO_CATEGORIES),
        [
            (sunday(3), 1, 8, 4, 50, 50, 2, 8**0.5),
            *[(sunday(3), horizon, 4, 4, 0, 0, 0, 0) for horizon in (2, 3, 4)],
            (sunday(3), 5, 2, 4, 100, 100, 1, 2**0.5),
            (sunday(3), 6, 0, 4, 400, 400, 2, 8**0.5),
        ],
    ),
    "forecast_error_by_category": Example(
        shop(make_weekly_sales("A", [4] * 11 + [8, 4]), TWO_CATEGORIES),
        [("Pantry", True, 1, 40, 1, 4, 12.5, 10), ("Unknown", False, 1, 0, 0, 0, 0, 0)],
    ),
    "best_baseline_per_sku": Example(
        shop(
            make_weekly_sales("A", [8, 0, 0, 0] * 5 + [8])
            + make_weekly_sales("B", range(21)),
            [*TWO_CATEGORIES, product("C")],
        ),
        [
            ("A", "lag_4", 0, 0, 3 * 6 + 6 * 2),
            ("B", "lag_1", 4, 9, 9 * 2.5),
            ("C", "roll_mean_4", 0, 0, 0),
        ],
    ),
    # All 11 origins forecast 24. The sorted errors are -3, -1, seven zeros, 3 and 7; the 2nd and 10th set the bounds.
    "forecast_intervals": Example(
        shop(make_weekly_sales("A", [4] * 14 + [1, 6, 5, 4, 7, 8]), TWO_CATEGORIES),
        [("A", 11, -1, 3, -1, 3), ("B", 11, 0, 0, 0, 0)],
        columns=(
            *("sku_id", "origins", "low_error", "high_error"),
            *("lower_units - forecast_6w_units", "upper_units - forecast_6w_units"),
        ),
    ),
    "forecast_bias_alerts": Example(
        shop(
            [
                make_sale("one_sale_now", 12, 50),
                make_sale("one_sale_before", 3, 400),
                *[make_sale("two_sales", 3, 400), make_sale("two_sales", 7)],
                *make_weekly_sales("rising", range(13)),
                *make_weekly_sales("falling", range(26, 0, -2)),
                *make_weekly_sales("large_and_flat", range(1000, 1013)),
            ],
            map(
                product,
                [
                    "one_sale_now",
                    "one_sale_before",
                    "two_sales",
                    "rising",
                    "falling",
                    "large_and_flat",
                ],
            ),
        ),
        [
            ("rising", 72, 49.5, 9, 9, "under_forecast"),
            ("falling", 90, 135, -9, 9, "over_forecast"),
        ],
    ),
    "launch_curves": Example(
        shop(
            make_weekly_sales("A", [0, 2, 6]) + make_weekly_sales("old", [9, 9, 9]),
            map(product, ["A", "flop", "old", "planned"]),
            sku_launches=[
                {"sku_id": sku, "launch_date": day(day_offset)}
                for sku, day_offset in {
                    "A": 13,
                    "flop": 14,
                    "old": 6,
                    "planned": 21,
                }.items()
            ],
        ),
        [("Pantry", 1, 2, 0.5, 1), ("Pantry", 2, 1, 1, 6)],
    ),
}

# A and B each sell 4 units a week, so both forecasts are 24. C last sold in the first week; X is not in the SKU master.
INVENTORY_INPUTS = shop(
    [
        *make_weekly_sales("A", [3] * 9),
        *make_weekly_sales("A", [1] * 9, store_id="S2"),
        *make_weekly_sales("B", [4] * 9, store_id=None),
        *[make_sale("C", 0), make_sale("X", 8), make_sale("X", 8, -1)],
    ],
    [product("A"), product("B"), product("C", category=None)],
    inventory_snapshot=[
        stock("A", -2, "S1", 5, 3),
        stock("A", 8, "S2", 8, 8),
        stock("B", 48, "S1", 40, 49),
        stock("C", 5, "S1", 4),
        stock("X", 1),
    ],
)

INVENTORY_EXAMPLES = {
    "store_forecast_allocation": Example(
        INVENTORY_INPUTS,
        [
            ("A", "S1", 24, 0.75, 18),
            ("A", "S2", 8, 0.25, 6),
            ("B", "Unknown", 32, 1, 24),
        ],
    ),
    "store_risk_scores": Example(
        INVENTORY_INPUTS,
        [
            ("S1", "A", -2, 3, 18, -2 / 3, 1, 0, 0, REORDER, 120, 0),
            ("S2", "A", 8, 1, 6, 8, 0, 1 / 3, 1 / 6, HEALTHY, 0, 12),
            ("S1", "B", 48, 0, 0, 99, 0, 0, 0, HEALTHY, 0, 288),
        ],
        "sku_id < 'C'",
    ),
    "reorder_point_breaches": Example(
        INVENTORY_INPUTS,
        [
            ("S1", "A", -2, 5, 3, "out_of_stock", 7),
            ("S2", "A", 8, 8, 8, "at_reorder_point", 0),
            ("S1", "B", 48, 40, 49, "below_safety", 1),
        ],
    ),
    "replenishment_orders": Example(
        INVENTORY_INPUTS, [("A", 6, 11, 24, 29, 174, 8, 2)]
    ),
    "dead_stock": Example(
        INVENTORY_INPUTS,
        [
            ("C", None, True, 5, HEALTHY, 30, day(2), 56),
            ("X", None, False, 1, HEALTHY, 0, day(58), 0),
        ],
    ),
    "category_exposure": Example(
        INVENTORY_INPUTS,
        [
            ("Pantry", 1, 1, 0, 0, 54, 324, 6.75, 100, 144),
            ("Unknown", 0, 0, 0, 2, 6, 30, 99, 0, 30),
        ],
    ),
    "impact_ranked_actions": Example(
        INVENTORY_INPUTS
        | {"inventory_snapshot": [stock("A", 8), stock("B", 0), stock("C", 5)]},
        [("B", REORDER, 160, 1, 2 / 3), ("A", REORDER, 80, 2, 1)],
    ),
    # A has 1.5 weeks of cover, and B has an overstock risk of exactly 0.5.
    "risk_threshold_sweep": Example(
        INVENTORY_INPUTS,
        [
            *[
                (2, 0.25, 1, 1, 0, 2, 20),
                (2, 0.5, 0, 1, 0, 3, 20),
                (2, 0.75, 0, 0, 0, 4, 20),
            ],
            *[
                (6, 0.25, 1, 1, 0, 2, 180),
                (6, 0.5, 1, 1, 0, 2, 180),
                (6, 0.75, 1, 0, 0, 3, 180),
            ],
        ],
        "target_weeks IN (2, 6)",
    ),
    # The only evaluated week has an error of 4. 1.645 * 4 * sqrt(2) is 9.3, and the lead-time forecast is 5 + 5.25.
    "safety_stock_targets": Example(
        shop(
            make_weekly_sales("A", [4, 4, 4, 4, 8]),
            inventory_snapshot=[stock("A", 1, "S1", 2, 3)],
        ),
        [("A", 1, 2, 3, 4, 10, 21)],
    ),
}

# Day 29 is the first of December.
STOCK_HISTORY_INPUTS = shop(
    [
        make_sale_on_day("A", 20, 9),
        make_sale_on_day("A", 26, 3),
        *[make_sale_on_day("A", 28, 4)] * 2,
        make_sale_on_day("A", 30, -1),
        make_sale_on_day("A", 40, 9),
    ],
    stock_history=[
        make_stock_reading(1, "A", 26, 5),
        make_stock_reading(2, "A", 27, 5),
        make_stock_reading(9, "A", 28, 0),
        make_stock_reading(3, "A", 28, 99),
        make_stock_reading(4, "A", 31, 10),
        make_stock_reading(5, "A", 50, None),
    ],
)

STOCK_HISTORY_EXAMPLES = {
    "stock_ledger": Example(
        STOCK_HISTORY_INPUTS,
        [
            ("S1", "A", day(26), day(27), 5),
            ("S1", "A", day(28), day(30), 0),
            ("S1", "A", day(31), day(31), 10),
        ],
    ),
    "stream_stock_levels": Example(STOCK_HISTORY_INPUTS, [("S1", "A", day(31), 4, 10)]),
    "stock_reconciliation": Example(
        STOCK_HISTORY_INPUTS,
        [("S1", "2020-11", 4, 0, 1, 6, -5), ("S1", "2020-12", -1, 10, 1, 6, 10)],
    ),
    "inventory_turnover": Example(
        STOCK_HISTORY_INPUTS,
        [
            ("Pantry", "2020-11", 3, 2 / 3, 20, 7, 42, 255.5),
            ("Pantry", "2020-12", 3, 1 / 3, 20, -1, -6, -36.5),
        ],
    ),
    "lost_sales_estimate": Example(
        STOCK_HISTORY_INPUTS, [("A", sunday(4), 2, 3, 2 * 7 / 56, 3.25, 2.5)]
    ),
    # A stops selling with stock on hand and has an interim stockout. B sells out, C keeps selling, and D sells once.
    "phantom_stock": Example(
        shop(
            [
                make_sale_on_day(sku, day_offset)
                for sku, num_days in zip("ABCD", (20, 20, 50, 1))
                for day_offset in range(num_days)
            ]
            + [make_sale_on_day("A", 19), make_sale_on_day("A", 45, -1)],
            TWO_CATEGORIES,
            stock_history=[
                *[
                    make_stock_reading(entry_id, sku, 0, 60)
                    for entry_id, sku in enumerate("ABCD")
                ],
                *[
                    make_stock_reading(4, "A", 25, 0),
                    make_stock_reading(5, "A", 35, 7),
                    make_stock_reading(6, "B", 19, 0),
                    make_stock_reading(7, "B", 49, 9),
                ],
            ],
        ),
        [("S1", "A", day(19), 7, 20, 40, 20, 0.5**20)],
    ),
    "risk_score_backtest": Example(
        shop(
            make_weekly_sales("A", [4] * 14) + make_weekly_sales("B", [4] * 14),
            TWO_CATEGORIES,
            stock_history=[
                *[
                    make_stock_reading(1, "A", 55, 10),
                    make_stock_reading(2, "A", 0, -2, "S2"),
                    make_stock_reading(3, "A", 55 + 28, 2),
                ],
                *[
                    make_stock_reading(4, "B", 0, 48),
                    make_stock_reading(5, "B", 55 + 29, 0),
                ],
            ],
        ),
        [(sunday(7), REORDER, 1, 80, 1, 1, 0), (sunday(7), MARKDOWN, 1, 0, 0, 0, 1)],
    ),
    # A still holds 2 of its initial 5 units, plus the 1, 3, 4 and 2 received 180, 90, 31 and 30 days before the end date.
    "stock_ageing": Example(
        shop(
            [],
            [product("A")],
            stock_history=[
                *[
                    make_stock_reading(10, "A", 19, 5),
                    make_stock_reading(11, "A", 20, 6),
                    make_stock_reading(12, "A", 110, 9),
                ],
                *[
                    make_stock_reading(13, "A", 169, 13),
                    make_stock_reading(14, "A", 170, 15),
                    make_stock_reading(15, "A", 200, 12),
                ],
                *[
                    make_stock_reading(1, "B", 0, 9),
                    make_stock_reading(2, "B", 5, -4),
                    make_stock_reading(3, "B", 10, 3),
                ],
                *[make_stock_reading(4, "C", 0, 9), make_stock_reading(5, "C", 5, 0)],
            ],
        ),
        [
            ("S1", "A", 12, 2, 7, 1, 2, day(19), 996 / 12, 12),
            ("S1", "B", 3, 0, 0, 0, 3, day(10), 190, 0),
        ],
    ),
    # Completed stockouts of 2, 2 and 5 days, plus one still open (right-censored) after 3 days.
    "stockout_durations": Example(
        shop(
            [],
            stock_history=[
                *[
                    make_stock_reading(day_offset, "A", day_offset, units)
                    for day_offset, units in (
                        (0, 0),
                        (1, -1),
                        (2, 4),
                        (3, 0),
                        (5, 1),
                        (7, 0),
                    )
                ],
                *[
                    make_stock_reading(8, "A", 5, 0, "S2"),
                    make_stock_reading(9, "A", 10, 2, "S2"),
                ],
            ],
        ),
        [
            ("Pantry", 2, 2, 0, 4, 0.5),
            ("Pantry", 3, 0, 1, 2, 0.5),
            ("Pantry", 5, 1, 0, 1, 0),
        ],
    ),
    # Opening stock is 6 * 4 - 10 and falls to 10, then 6, triggering an order of 8 that arrives three weeks later. The
    # week before delivery loses 2 units of sales and orders 6 more, as the inventory position is exactly twice the mean.
    "reorder_policy_simulation": Example(
        shop(
            make_weekly_sales("A", [4] * 13),
            TWO_CATEGORIES,
            inventory_snapshot=[stock("A", 99, safety_stock=-10)],
        ),
        [("A", 14, 20, 2, 2, 14, (10 + 6 + 2 + 0 + 4) / 5, 4, 20)],
    ),
}

EXAMPLES = (
    QUALITY_EXAMPLES
    | ANALYSIS_EXAMPLES
    | PROMOTION_EXAMPLES
    | FORECAST_EXAMPLES
    | INVENTORY_EXAMPLES
    | STOCK_HISTORY_EXAMPLES
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by job name."""

    def run_example(name, input_dir):
        example = EXAMPLES[name]
        result_df = all_jobs()[name](spark, write_inputs(input_dir, **example.tables))
        return result_df.filter(example.where).selectExpr(*example.columns).collect()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    def normalize_rows(rows):
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert normalize_rows(outcomes[name].result()) == normalize_rows(
        EXAMPLES[name].rows
    )
