"""Simulate inventory against historical demand, assuming every 'Reorder Now' recommendation is followed.

Each week depends on the previous week but not on other products, so the simulation is an array fold per product row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import (
    AVERAGE_WEEKS,
    DEFAULT_POLICY,
    HISTORY_WEEKS,
    HORIZON_WEEKS,
    RiskPolicy,
)
from shelfcast.functions.series import row_mean, row_sum, value_at
from shelfcast.functions.values import floor_at_zero, or_zero, record
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.replenishment import LEAD_TIME_WEEKS

# The warm-up weeks that determine opening stock, plus two weeks to simulate.
MIN_WEEKS = HISTORY_WEEKS + 2

_UNIT_COLUMNS = (
    "opening_stock",
    "arrived_units",
    "demand_units",
    "lost_units",
    "closing_stock",
    "ordered_units",
)
_SIMULATION_TYPE = (
    f"array<struct<week: date, {', '.join(f'{name}: long' for name in _UNIT_COLUMNS)}>>"
)


def simulate_weekly_inventory(
    history: DemandHistory,
    policy: RiskPolicy = DEFAULT_POLICY,
    lead_weeks: int = LEAD_TIME_WEEKS,
) -> DataFrame:
    """Return simulated inventory per product and week after week eight. ``history`` must include ``safety_stock``.

    The order-up-to level is the six-week forecast at the end of a week plus safety stock. Stock starts at week eight's
    level. Each later week, due orders arrive and demand is fulfilled or lost. If the inventory position (on hand plus
    on order) has a high stockout risk, an order restores that level and is in transit for ``lead_weeks`` full weeks.
    """
    weeks, units = history.weeks, F.col("units")
    reorder_cover_weeks = policy.target_weeks * (1 - policy.threshold)

    def simulate_week(acc: Column, week_index: Column) -> Column:
        def get_prior_state(lag: int) -> Column:
            return F.try_element_at(acc, F.lit(-lag))

        opening_stock = F.coalesce(
            get_prior_state(1)["closing_stock"], F.col("first_target")
        )
        *in_transit, arrived_units = (
            or_zero(get_prior_state(lag)["ordered_units"])
            for lag in range(1, lead_weeks + 2)
        )
        demand = floor_at_zero(F.get(units, week_index))
        closing_stock = floor_at_zero(opening_stock + arrived_units - demand)
        inventory_position = row_sum([closing_stock, *in_transit])
        mean_demand = row_mean(
            [F.get(units, week_index - lag) for lag in range(HISTORY_WEEKS)]
        )
        needs_reorder = (inventory_position <= reorder_cover_weeks * mean_demand) & (
            mean_demand > 0
        )
        state = record(
            week=weeks.sunday_at(week_index),
            opening_stock=opening_stock,
            arrived_units=arrived_units,
            demand_units=demand,
            lost_units=floor_at_zero(demand - opening_stock - arrived_units),
            closing_stock=closing_stock,
            ordered_units=floor_at_zero(
                F.when(
                    needs_reorder, _order_up_to_level(week_index) - inventory_position
                )
            ),
        )
        return F.array_append(acc, state)

    states = F.aggregate(
        weeks.indexes(weeks.drop_first(HISTORY_WEEKS)),
        F.array().cast(_SIMULATION_TYPE),
        simulate_week,
    )
    initialized = history.rows.withColumn(
        "first_target", _order_up_to_level(F.lit(HISTORY_WEEKS - 1))
    )
    simulation = initialized.select("sku_id", F.inline(states), "unit_price")
    return simulation.withColumn(
        "lost_revenue", F.col("lost_units") * or_zero("unit_price")
    ).drop("unit_price")


def summarize_simulation(simulation: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`simulate_weekly_inventory` per product, including orders still in transit."""
    return simulation.groupBy("sku_id").agg(
        F.min_by("opening_stock", "week").alias("opening_stock"),
        F.sum("demand_units").alias("demand_units"),
        F.sum("lost_units").alias("lost_units"),
        F.count_if(F.col("ordered_units") > 0).alias("order_count"),
        F.sum("ordered_units").alias("ordered_units"),
        F.avg("closing_stock").alias("mean_stock"),
        F.max_by("closing_stock", "week").alias("closing_stock"),
        F.sum("lost_revenue").alias("lost_revenue"),
    )


def _order_up_to_level(week_index: Column) -> Column:
    def append_forecast(series: Column, _: Column) -> Column:
        window_values = [
            F.element_at(series, -lag) for lag in range(AVERAGE_WEEKS, 0, -1)
        ]
        return F.array_append(series, floor_at_zero(row_mean(window_values)))

    def sum_forecast(series: Column) -> Column:
        return row_sum([series[AVERAGE_WEEKS + step] for step in range(HORIZON_WEEKS)])

    actuals = F.array(
        *[
            value_at(F.col("units"), week_index - lag)
            for lag in reversed(range(AVERAGE_WEEKS))
        ]
    )
    forecast = F.aggregate(
        F.sequence(F.lit(1), F.lit(HORIZON_WEEKS)),
        actuals,
        append_forecast,
        sum_forecast,
    )
    return floor_at_zero(F.ceil(forecast + F.col("safety_stock")))
