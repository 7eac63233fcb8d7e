"""Test pruned changepoint detection against brute-force search and unpruned dynamic programming."""

import math
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.level_shifts import segment_demand, find_segment_starts
from shelfcast.plans.demand import demand_level_shifts
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def compute_penalty(series, penalty_factor):
    return penalty_factor * max(np.var(series), 1) * math.log(len(series))


def enumerate_segmentations(stop, min_length):
    yield (0,)
    for start in range(min_length, stop - min_length + 1):
        yield from (
            (*prefix, start) for prefix in enumerate_segmentations(start, min_length)
        )


def segment_without_pruning(series):
    prefix_sums, prefix_squares = (
        [0, *np.cumsum(np.power(series, power)).tolist()] for power in (1, 2)
    )
    penalty = compute_penalty(series, 3)

    def segment_cost(start, stop):
        return (
            prefix_squares[stop]
            - prefix_squares[start]
            - (prefix_sums[stop] - prefix_sums[start]) ** 2 / (stop - start)
        )

    @cache
    def solve_prefix(stop):
        candidates = [(segment_cost(0, stop), (0,))]
        candidates += [
            (
                solve_prefix(split)[0] + penalty + segment_cost(split, stop),
                (*solve_prefix(split)[1], split),
            )
            for split in range(4, stop - 3)
        ]
        tie_threshold = min(candidates)[0] * (1 + 1e-12)
        return next(
            candidate for candidate in candidates if candidate[0] <= tie_threshold
        )

    return solve_prefix(len(series))[1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from([-3, 0, 0, 1, 6, 12]), st.integers(1, 4)),
        min_size=1,
        max_size=5,
    ),
    st.integers(2, 4),
    st.sampled_from([0.02, 0.3, 3]),
)
def test_segmentation_minimizes_cost_and_breaks_ties_by_earliest_last_segment(
    runs, min_length, penalty_factor
):
    series = np.repeat(*zip(*runs))
    costs = {
        starts: sum(
            len(segment) * segment.var() + compute_penalty(series, penalty_factor)
            for segment in np.split(series, starts[1:])
        )
        - compute_penalty(series, penalty_factor)
        for starts in enumerate_segmentations(len(series), min_length)
    }
    optimal_segmentations = [
        starts
        for starts, cost in costs.items()
        if cost <= min(costs.values()) * (1 + 1e-9)
    ]
    start_mask = find_segment_starts(
        np.stack([series[::-1], series, series * 0]), min_length, penalty_factor
    )[1]
    assert tuple(np.flatnonzero(start_mask)) == min(
        optimal_segmentations, key=lambda starts: starts[::-1]
    )


def test_detects_sustained_shift_at_any_baseline_and_ignores_spike(spark):
    step = [2] * 20 + [9] * 20
    series = {
        "step": step,
        "high": [10**12 + units for units in step],
        "spike": [2] * 20 + [90] + [2] * 19,
    }
    segments_df = segment_demand(shops.make_demand_history(spark, **series)).orderBy(
        "sku_id", "first_week"
    )
    assert segments_df.drop("first_week", "last_week").collect() == [
        ("high", 20, 10**12 + 2, None),
        ("high", 20, 10**12 + 9, 10**12 + 2),
        ("spike", 40, 4.2, None),
        ("step", 20, 2, None),
        ("step", 20, 9, 2),
    ]


def test_demand_level_shifts_matches_unpruned_reference_for_every_sku(
    spark, small_chain
):
    result = demand_level_shifts(spark, small_chain).toArrow()
    expected = []
    for sku, sku_demand in (
        run_sql_definition(small_chain, "weekly_demand")
        .to_pandas()
        .sort_values("date")
        .groupby("sku_id")
    ):
        series = sku_demand.quantity.tolist()
        week_dates = sku_demand.date.tolist()
        previous_mean = None
        for start, stop in pairwise([*segment_without_pruning(series), len(series)]):
            mean = np.mean(series[start:stop])
            expected.append(
                (
                    sku,
                    week_dates[start],
                    week_dates[stop - 1],
                    stop - start,
                    mean,
                    previous_mean,
                )
            )
            previous_mean = mean
    assert result["previous_mean_units"].null_count < len(result)
    assert_same_rows(result, pa.table(list(zip(*expected)), schema=result.schema))


def test_empty_sales_returns_no_segments(spark, tmp_path):
    assert (
        demand_level_shifts(
            spark, shops.write_inputs(tmp_path, sku_master=[shops.product("A")])
        ).collect()
        == []
    )
