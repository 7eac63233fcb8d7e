"""Tests for weekly demand aggregation, feature engineering and best-seller selection."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators import demand, features, patterns, reporting
from shelfcast.sources.schemas import EXTRACTS, SALES
from tests.comparison import assert_same_rows
from tests.shops import create_df, make_demand_history, product, make_sale

ONE_TO_TEN = range(1, 11)


def tables(spark, sales_rows, skus):
    return create_df(spark, SALES, sales_rows), create_df(
        spark, EXTRACTS["sku_master"], [product(sku) for sku in skus]
    )


def units_by_sku(history):
    return {row.sku_id: row.units for row in history.rows.collect()}


def test_missing_weeks_are_omitted_or_zero_filled_over_active_or_full_range(spark):
    sales_rows = [
        make_sale("unlisted", 0),
        make_sale("A", 1, 2),
        make_sale("A", 3, 5),
        make_sale("unlisted", 4),
        make_sale(None, 9),
    ]
    sales, products = tables(spark, sales_rows, ["A", "never_sold"])
    weekly_df = demand.weekly_units(sales)

    assert weekly_df.filter("sku_id = 'A'").count() == 2
    assert [
        row.units
        for row in demand.build_active_range_history(sales, products)
        .orderBy("week")
        .collect()
    ] == [2, 0, 5]
    history = demand.build_demand_history(
        weekly_df, products, demand.demand_weeks(sales)
    )
    assert units_by_sku(history) == {"A": [0, 2, 0, 5, 0], "never_sold": [0] * 5}


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ABX"), st.integers(0, 11), st.none() | st.integers(-5, 50)
        ),
        min_size=3,
    )
)
def test_both_history_builders_preserve_weekly_totals(spark, transactions):
    sales, products = tables(
        spark, [make_sale(*transaction) for transaction in transactions], "ABC"
    )
    weeks = demand.demand_weeks(sales)
    week_indices = range(
        min(week for _, week, _ in transactions),
        max(week for _, week, _ in transactions) + 1,
    )
    expected = {
        sku: [
            sum(q or 0 for s, w, q in transactions if (s, w) == (sku, week))
            for week in week_indices
        ]
        for sku in "ABC"
    }

    assert (
        units_by_sku(
            demand.build_demand_history(demand.weekly_units(sales), products, weeks)
        )
        == expected
    )
    assert units_by_sku(demand.build_short_history(sales, products, weeks)) == expected


def test_rolling_features_are_zero_until_window_is_full(spark):
    features_df = features.build_weekly_features(
        make_demand_history(spark, A=ONE_TO_TEN)
    ).select("quantity", *features.HISTORY_FEATURES)
    by_week = {row[0]: row[1:] for row in features_df.collect()}
    assert by_week[1] == (0, 0, 0, 0, 0, 0, 0)
    assert by_week[4] == (3, 2, 0, 0, 0, 0, 0)
    assert by_week[5] == (4, 3, 1, 0, 2.5, 0, 0)
    assert by_week[8] == (7, 6, 4, 0, 5.5, 0, 0)
    assert by_week[9] == pytest.approx((8, 7, 5, 1, 6.5, 4.5, 2.449490))


def test_weekly_features_have_no_target_leakage(spark):
    modified_units = [*range(1, 10), 1000]
    original_df, modified_df = (
        features.build_weekly_features(make_demand_history(spark, A=units))
        for units in (ONE_TO_TEN, modified_units)
    )
    assert_same_rows(original_df.drop("quantity"), modified_df.drop("quantity"))


def test_holdout_is_last_nine_weeks(spark):
    history = make_demand_history(spark, A=ONE_TO_TEN)
    assert [row.quantity for row in features.build_training_set(history).collect()] == [
        1
    ]
    assert [
        row.quantity for row in features.build_holdout_set(history).collect()
    ] == list(range(2, 11))


def test_next_week_features_use_population_stddev(spark):
    row = features.build_next_week_features(
        make_demand_history(spark, A=ONE_TO_TEN)
    ).first()
    assert row.forecast_week == date(2021, 1, 17)
    assert row[2:] == pytest.approx((10, 9, 7, 3, 8.5, 6.5, 2.291288, 1, 2, 10, 6))


def test_sales_rank_includes_unlisted_skus_and_breaks_ties_by_lowest_id(spark):
    sales_rows = [
        make_sale("unlisted", 0, 9),
        make_sale("B", 0, 5),
        make_sale("A", 0, 1),
        make_sale("A", 0, 4, sold_at=None),
    ]
    sales, products = tables(spark, sales_rows, "ABC")
    routing = demand.assign_forecast_methods(
        demand.compute_sku_volume(sales), products, count=2
    ).collect()
    assert {row.sku_id: (row.sales_rank, row.method) for row in routing} == {
        "unlisted": (1, "none"),
        "A": (2, "forest"),
        "B": (3, "moving_average"),
        "C": (None, "moving_average"),
    }
    assert units_by_sku(
        demand.build_best_seller_history(
            sales, products, demand.demand_weeks(sales), count=2
        )
    ) == {"A": [1]}


def test_demand_exactly_at_threshold_is_not_a_spike(spark):
    # These eight weeks have a mean of 10 and a sample standard deviation of 2, so the threshold is 16.
    baseline_units = [13, 7, 12, 8, 11, 9, 10, 10]
    scaled_units = [units * 10**9 for units in baseline_units]
    history = make_demand_history(
        spark,
        on_limit=[*baseline_units, 16],
        above=[*baseline_units, 17],
        flat=[5] * 8 + [500],
        huge_on_limit=[*scaled_units, 16 * 10**9],
        huge_above=[*scaled_units, 16 * 10**9 + 1],
    )
    spikes = {
        row.sku_id: row.z_score
        for row in patterns.detect_demand_spikes(history).collect()
    }
    assert spikes == pytest.approx({"above": 3.5, "huge_above": 3})


def test_only_revenue_trend_zero_fills_missing_months(spark):
    sales = create_df(
        spark,
        SALES,
        [make_sale("A", 0, sold_at=datetime(2024, month, 31)) for month in (1, 3)],
    )
    assert {row.month for row in reporting.monthly_revenue(sales).collect()} == {
        "2024-01",
        "2024-03",
    }
    assert dict(reporting.revenue_trend(sales).collect()) == {
        date(2024, 1, 31): Decimal(10),
        date(2024, 2, 29): Decimal(0),
        date(2024, 3, 31): Decimal(10),
    }
