"""Replenishment planning: orders, inter-store transfers, stockout projections and dead stock."""

import math
from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import (
    AVERAGE_WEEKS,
    DEFAULT_POLICY,
    HISTORY_WEEKS,
    REORDER,
    UNKNOWN,
    RiskPolicy,
)
from shelfcast.functions.series import row_mean, row_sum, value_at
from shelfcast.functions.values import floor_at_zero, or_unknown, or_zero, total
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.forecasting import (
    Forecast,
    forecast_step_columns,
    moving_average_forecast,
)
from shelfcast.operators.risk import (
    STOCK_LEVEL_COLUMNS,
    STORE_SKU_KEYS,
    build_demand_outlook,
    compute_inventory_position,
    with_risk_scores,
)

LEAD_TIME_WEEKS = 2

# Number of weeks of forecast errors used to size safety stock.
ERROR_WEEKS = 26


def reorder_point_breaches(inventory: DataFrame) -> DataFrame:
    """Return store inventory positions that are out of stock, below safety stock, or at or below the reorder point."""
    stock, reorder_point, safety_stock = map(F.col, STOCK_LEVEL_COLUMNS)
    status = (
        F.when(stock <= 0, "out_of_stock")
        .when(stock < safety_stock, "below_safety")
        .when(stock <= reorder_point, "at_reorder_point")
    )
    shortfall = floor_at_zero(F.greatest(reorder_point, safety_stock) - stock)
    positions = compute_inventory_position(inventory, STORE_SKU_KEYS).withColumns(
        {"status": status, "shortfall_units": shortfall}
    )
    return positions.filter(F.col("status").isNotNull())


def replenishment_orders(
    inventory: DataFrame,
    history: DemandHistory,
    lead_weeks: int = LEAD_TIME_WEEKS,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the units needed to cover forecast and safety stock, and the lead-time shortfall, per SKU to reorder."""
    scored = with_risk_scores(
        compute_inventory_position(inventory).join(
            build_demand_outlook(history), "sku_id"
        ),
        policy,
    )
    available_stock = floor_at_zero("stock_on_hand")
    order_units = floor_at_zero(
        F.ceil(F.col("forecast_6w_units") + F.col("safety_stock") - available_stock)
    )
    lead_time_units = row_sum(forecast_step_columns(lead_weeks))
    return scored.filter(F.col("action") == REORDER).select(
        "sku_id",
        "stock_on_hand",
        "safety_stock",
        "forecast_6w_units",
        order_units.alias("order_units"),
        (order_units * F.col("cost_price")).alias("order_cost"),
        lead_time_units.alias("lead_time_units"),
        floor_at_zero(lead_time_units - available_stock).alias("short_before_delivery"),
    )


def safety_stock_targets(
    inventory: DataFrame,
    history: DemandHistory,
    lead_weeks: int = LEAD_TIME_WEEKS,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the safety stock that covers forecast error over the lead time with probability ``service_level``.

    ``forecast_rmse`` is the moving average's one-week-ahead RMSE over recent weeks. Weekly errors are assumed to be
    independent and normally distributed. The target reorder point is forecast lead-time demand plus safety stock.
    """
    eval_weeks = history.weeks.drop_first(AVERAGE_WEEKS).tail(ERROR_WEEKS)

    def add_squared_error(acc: Column, week_index: Column) -> Column:
        lagged_units = [
            value_at(F.col("units"), week_index - lag)
            for lag in range(AVERAGE_WEEKS, 0, -1)
        ]
        return acc + F.pow(
            value_at(F.col("units"), week_index)
            - floor_at_zero(row_mean(lagged_units)),
            2,
        )

    rmse = F.sqrt(
        F.aggregate(history.weeks.indexes(eval_weeks), F.lit(0.0), add_squared_error)
        / max(eval_weeks.count, 1)
    )
    safety_stock = F.ceil(
        F.col("forecast_rmse")
        * (NormalDist().inv_cdf(service_level) * math.sqrt(lead_weeks))
    )
    positions = moving_average_forecast(history).rows.join(
        compute_inventory_position(inventory), "sku_id"
    )
    return positions.withColumn("forecast_rmse", rmse).select(
        "sku_id",
        *STOCK_LEVEL_COLUMNS,
        "forecast_rmse",
        safety_stock.alias("target_safety_stock"),
        (F.ceil(row_sum(forecast_step_columns(lead_weeks))) + safety_stock).alias(
            "target_reorder_point"
        ),
    )


def project_stock_depletion(inventory: DataFrame, forecast: Forecast) -> DataFrame:
    """Project each product's weekly stock over the forecast horizon, assuming no deliveries and no backorders."""
    positions = forecast.rows.join(compute_inventory_position(inventory), "sku_id")
    balance = floor_at_zero("stock_on_hand").cast("double")
    opening_balances = []
    for week, demand in enumerate(forecast.steps):
        positions = positions.withColumn(f"left_{week}", balance)
        opening_balances.append(F.col(f"left_{week}"))
        balance = opening_balances[-1] - demand

    # The balance goes negative after a stockout and stays negative.
    balance = F.col("left")
    demand = F.col("forecast_units")
    projection = replace(forecast, rows=positions).by_week(left=opening_balances)
    return projection.select(
        "sku_id",
        "forecast_week",
        demand,
        floor_at_zero(balance).alias("opening_stock"),
        floor_at_zero(balance - demand).alias("closing_stock"),
        floor_at_zero(demand - floor_at_zero(balance)).alias("unmet_units"),
        ((balance >= 0) & (demand > balance)).alias("first_short_week"),
    )


def dead_stock(risk: DataFrame, raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return in-stock products with no forecast demand, including the last sale date and days since that sale."""
    latest_day = raw_sales.agg(F.max("sold_at").cast("date")).scalar()
    last_sales = (
        raw_sales.filter(F.col("quantity") > 0)
        .groupBy("sku_id")
        .agg(F.max("sold_at").cast("date").alias("last_sale_date"))
    )
    idle_stock = risk.filter(
        (F.col("stock_on_hand") > 0) & (F.col("forecast_6w_units") == 0)
    )
    return (
        idle_stock.join(
            products.select("sku_id", F.lit(True).alias("listed")), "sku_id", "left"
        )
        .join(last_sales, "sku_id", "left")
        .select(
            "sku_id",
            "category",
            F.col("listed").isNotNull().alias("in_master"),
            "stock_on_hand",
            "action",
            "capital_locked",
            "last_sale_date",
            F.datediff(latest_day, "last_sale_date").alias("idle_days"),
        )
    )


def allocate_to_stores(forecast: Forecast, sales: DataFrame) -> DataFrame:
    """Allocate each product's forecast total to stores by their share of its last eight weeks of sales.

    If no store has positive recent sales, the forecast is assigned to the ``Unknown`` store to preserve the total.
    """
    store_shares = (
        sales.filter(
            forecast.history_weeks.tail(HISTORY_WEEKS).contains(F.col("sold_at"))
        )
        .groupBy("sku_id", or_unknown("store_id").alias("store_id"))
        .agg(total("quantity").alias("recent_units"))
        .filter(F.col("recent_units") > 0)
        .withColumn(
            "share",
            F.col("recent_units")
            / F.sum("recent_units").over(Window.partitionBy("sku_id")),
        )
    )
    chain_total = F.col("forecast_6w_units")
    share = F.coalesce("share", F.lit(1.0))
    allocations = forecast.with_total().join(store_shares, "sku_id", "left")
    return allocations.filter(
        F.col("recent_units").isNotNull() | (chain_total > 0)
    ).select(
        "sku_id",
        F.coalesce("store_id", F.lit(UNKNOWN)).alias("store_id"),
        or_zero("recent_units").alias("recent_units"),
        share.alias("share"),
        (share * chain_total).alias("forecast_6w_units"),
    )


def plan_store_transfers(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Match each product's largest store surpluses to its largest deficits without a cross join of stores.

    Separate cumulative sums of surpluses and deficits give each store an interval of units. Each interval endpoint
    on either side ends a transfer, whose source and destination are the two stores whose intervals cover it.
    """
    positions = compute_inventory_position(inventory, STORE_SKU_KEYS).join(
        stores.select("store_id"), "store_id", "left_semi"
    )
    balance = floor_at_zero("stock_on_hand") - floor_at_zero("reorder_point")
    imbalances = positions.select(
        "sku_id",
        "store_id",
        (balance > 0).alias("gives"),
        F.abs(balance).alias("amount"),
    )

    priority_window = Window.partitionBy("sku_id", "gives").orderBy(
        F.desc("amount"), "store_id"
    )
    intervals = (
        imbalances.filter(F.col("amount") > 0)
        .repartition("sku_id")
        .withColumn(
            "ends_at",
            F.sum("amount").over(
                priority_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    # In descending endpoint order, the last source and destination seen are those whose intervals cover this point.
    sweep_window = Window.partitionBy("sku_id").orderBy(F.desc("ends_at"))
    has_surplus = F.col("gives")
    store = F.col("store_id")
    transfers = intervals.select(
        "sku_id",
        F.last(F.when(has_surplus, store), ignorenulls=True)
        .over(sweep_window)
        .alias("from_store"),
        F.last(F.when(~has_surplus, store), ignorenulls=True)
        .over(sweep_window)
        .alias("to_store"),
        (F.col("ends_at") - F.lead("ends_at", default=0).over(sweep_window)).alias(
            "units"
        ),
    )
    return transfers.dropna().filter(F.col("units") > 0)
