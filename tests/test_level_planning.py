"""Test level-shift risk and forecasts against hand-computed values and unpruned segmentation, using synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.config import HEALTHY, MARKDOWN, REORDER
from shelfcast.operators import level_planning
from shelfcast.plans.demand import level_shift_backtest
from shelfcast.plans.inventory import level_shift_risk
from shelfcast.sources.schemas import INPUTS
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition
from tests.test_level_shifts import segment_without_pruning

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


@pytest.fixture(scope="module")
def series(small_chain):
    weekly_demand = (
        run_sql_definition(small_chain, "weekly_demand").to_pandas().sort_values("date")
    )
    return {
        sku: sku_demand.quantity.tolist()
        for sku, sku_demand in weekly_demand.groupby("sku_id")
    }


def test_level_shift_within_last_eight_weeks_changes_action(cluster_like):
    step_up = [2] * 36 + [20] * 4
    step_down = [20] * 36 + [2] * 4
    history = shops.make_demand_history(
        cluster_like,
        rise=step_up,
        fall=step_down,
        unstocked=step_up,
        settled=[2] * 26 + [20] * 14,
        steady=[5] * 40,
    )
    stock_by_sku = {"rise": 30, "fall": 24, "settled": 1, "steady": 1, "unlisted": 1}
    inventory = [
        {"sku_id": sku, "stock_on_hand": units} for sku, units in stock_by_sku.items()
    ]
    risk_df = level_planning.score_level_shift_risk(
        history, shops.create_df(cluster_like, INPUTS["inventory_snapshot"], inventory)
    )
    assert risk_df.orderBy("sku_id").collect() == [
        ("fall", history.weeks.sunday(36), 20, 2, 24, MARKDOWN, MARKDOWN, 12, 0, 72),
        ("rise", history.weeks.sunday(36), 2, 20, 30, HEALTHY, REORDER, 1.5, 500, 0),
    ]


def test_level_shift_risk_lists_stocked_skus_with_recent_shift(
    spark, small_chain, series
):
    planned_actions = (
        run_sql_definition(small_chain, "risk_scores")
        .to_pandas()
        .set_index("sku_id")
        .action
    )
    last_segment_weeks = {
        sku: len(units) - segment_without_pruning(units)[-1]
        for sku, units in series.items()
        if sku in planned_actions
    }
    expected = sorted(
        (sku, planned_actions[sku])
        for sku, weeks in last_segment_weeks.items()
        if weeks <= 13
    )
    assert (
        sorted(
            level_shift_risk(spark, small_chain)
            .select("sku_id", "planned_action")
            .collect()
        )
        == expected
    )
    assert expected


def test_backtest_matches_reference_with_six_week_holdout(spark, small_chain, series):
    forecasts = []
    for units in series.values():
        train = units[:-6]
        moving_avg_series = units[:-6]
        segment_start = segment_without_pruning(units[:-6])[-1]
        for _ in range(6):
            moving_avg_series.append(max(np.mean(moving_avg_series[-4:]), 0))
        shift_age = (
            "none"
            if not segment_start
            else "recent" if len(train) - segment_start <= 13 else "earlier"
        )
        values_by_method = {
            "current_level": train[segment_start:],
            "moving_average": moving_avg_series[-6:],
            "all_time_mean": train,
        }
        forecasts += [
            (shift_age, method, sum(units[-6:]), 6 * max(np.mean(values), 0))
            for method, values in values_by_method.items()
        ]
    expected = []
    for key, group in pd.DataFrame(
        forecasts, columns=["age", "method", "actual", "units"]
    ).groupby(["age", "method"]):
        error = group.actual - group.units
        wape = 100 * error.abs().sum() / (group.actual.abs().sum() or 1)
        expected.append(
            (
                *key,
                len(group),
                float(group.actual.sum()),
                group.units.sum(),
                wape,
                (error**2).mean() ** 0.5,
            )
        )
    result = level_shift_backtest(spark, small_chain).toArrow()
    assert_same_rows(result, pa.table(list(zip(*expected)), schema=result.schema))


@pytest.mark.parametrize("weeks", [0, 6])
@pytest.mark.parametrize("job", [level_shift_risk, level_shift_backtest])
def test_insufficient_history_returns_no_rows(spark, tmp_path, job, weeks):
    input_dir = shops.write_inputs(
        tmp_path,
        sku_master=[shops.product("A")],
        sales_transactions=[shops.make_sale("A", week) for week in range(weeks)],
        inventory_snapshot=[{"sku_id": "A", "stock_on_hand": 4}],
    )
    assert job(spark, input_dir).collect() == []
