"""Allocate a purchasing budget across all products to maximize expected revenue.

Demand is modeled as Poisson with the forecast as its mean. Each additional unit is less likely to sell than the
previous one, so its *yield* (expected revenue per unit of cost) decreases. The optimal plan buys every unit whose
yield exceeds a single global threshold: the Lagrange multiplier of the budget constraint. A histogram of cost by
yield locates that threshold, so only the units in the boundary bucket need sorting.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.values import floor_at_zero, or_zero, ratio, record, total
from shelfcast.operators.joins import fill_missing_groups
from shelfcast.operators.ranking import running_totals
from shelfcast.session import estimate_expansion_partitions
from shelfcast.sources.scratch import measured

# Units with a lower sale probability are never ordered, regardless of the remaining budget.
MIN_SALE_PROBABILITY = 1e-9

# Truncate the demand distribution at this many standard deviations from the mean, plus extra units on the upper tail.
# The probability mass outside that range is below 1e-18.
DEVIATIONS, FURTHER_UNITS = 9, 25

# Histogram buckets per unit of natural log yield. The range of doubles therefore bounds the histogram size.
GRADES = 32

# Costs are summed as exact decimal shares of the budget, so the plan does not depend on summation order. The tolerance
# above 1 prevents rounding from rejecting a unit that fits exactly.
SHARE_TYPE = "decimal(28,20)"
MAX_BUDGET_SHARE = Decimal("1.00000000001")

# At a yield of 1, a unit is expected to break even within the six-week forecast horizon.
FRONTIER_YIELDS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 1, 1.25, 1.5, 1.75, 2, 3)


def compute_half_order_cost(orders: DataFrame) -> float:
    """Return half the total ``order_cost``, floored at 0."""
    return max(
        float(orders.agg(total(F.col("order_cost").cast("decimal(38,15)"))).first()[0])
        / 2,
        0.0,
    )


def allocate_order_budget(risk: DataFrame, budget: float) -> DataFrame:
    """Compute ``order_units`` for every row of a risk table with a positive forecast, price and cost.

    Units are selected greedily by descending yield, with ties broken by SKU ID, until the next exceeds the budget.
    The gap to the optimal ``expected_gain`` is less than the expected revenue of that one unit.
    """
    if not budget >= 0:
        raise InputError(f"The budget must be 0 or more, not {budget}.")
    products_df = _filter_orderable_products(risk)
    affordable_df = products_df.filter(
        F.col("cost_price") <= budget * float(MAX_BUDGET_SHARE)
    )
    log_yield = F.log("unit_price") - F.log("cost_price") + F.log("chance")
    budget_share = F.least(
        ratio(F.col("units") * F.col("cost_price"), F.lit(budget)), F.lit(2)
    ).cast(SHARE_TYPE)
    allocation_cols = {
        "log_yield": log_yield,
        "grade": F.floor(log_yield * GRADES),
        "share": budget_share,
    }
    lots_df = measured(
        estimate_sale_probabilities(affordable_df).withColumns(allocation_cols)
    )

    selected_by_sku = _select_lots_within_budget(lots_df, budget).groupBy("sku_id")
    orders_df = selected_by_sku.agg(
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("chance")).alias("sold"),
    )
    return products_df.join(orders_df, "sku_id", "left").select(
        *("sku_id", "usable_stock", "forecast_6w_units"),
        or_zero("units").alias("order_units"),
        (or_zero("units") * F.col("cost_price")).alias("order_cost"),
        (or_zero("sold") * F.col("unit_price")).alias("expected_gain"),
        F.lit(float(budget)).alias("budget"),
    )


def compute_budget_frontier(
    risk: DataFrame, yields: Sequence[float] = FRONTIER_YIELDS
) -> DataFrame:
    """For each ``min_yield``, compute the ``budget`` needed to buy all higher-yield units and their expected revenue.

    Each allocation is optimal for its budget, and the marginal return on additional budget is at most ``min_yield``.
    """
    units = F.col("units")
    unit_cost = F.col("cost_price")
    unit_gain = F.col("unit_price") * F.col("chance")
    thresholds = F.array(*[record(min_yield=float(min_yield)) for min_yield in yields])
    totals_df = (
        estimate_sale_probabilities(_filter_orderable_products(risk))
        .select("*", F.inline(thresholds))
        .filter(unit_gain > F.col("min_yield") * unit_cost)
        .groupBy("min_yield")
        .agg(
            F.count_if(F.col("level") - units == F.col("usable_stock")).alias("skus"),
            F.sum(units).alias("order_units"),
            F.sum(units * unit_cost).alias("budget"),
            F.sum(units * unit_gain).alias("expected_gain"),
        )
    )
    return fill_missing_groups(totals_df, thresholds)


def estimate_sale_probabilities(products: DataFrame) -> DataFrame:
    """Return lots of ``units`` that raise ``usable_stock`` to ``level``, with their sale probability (``chance``).

    Each lot is a single unit, except that units certain to sell are combined into one lot. The number of lots per
    product therefore grows only with the square root of its forecast.
    """
    mean = F.col("forecast_6w_units")
    level = F.col("level")
    stock = F.col("usable_stock")
    min_level = floor_at_zero(F.floor(mean - DEVIATIONS * F.sqrt(mean)))
    max_level = F.ceil(mean + DEVIATIONS * F.sqrt(mean)) + FURTHER_UNITS
    sku_window = Window.partitionBy("sku_id")
    # Poisson recurrence: P(level) = P(level - 1) * mean / level. The common factor cancels during normalization.
    weight = F.exp(
        F.sum(F.when(level > min_level, F.log(mean / level)).otherwise(0)).over(
            sku_window.orderBy(level)
        )
    )
    tail_window = sku_window.orderBy(level.desc())
    full_window = tail_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sale_probability = F.sum("weight").over(tail_window) / F.sum("weight").over(
        full_window
    )
    units = F.when(level == min_level, level - stock).otherwise(1)
    return (
        products.filter(stock < max_level)
        .repartition(estimate_expansion_partitions(products), "sku_id")
        .withColumn("level", F.explode(F.sequence(min_level, max_level)))
        .withColumn("weight", weight)
        .withColumns({"chance": sale_probability, "units": units})
        .filter((level > stock) & (F.col("chance") >= MIN_SALE_PROBABILITY))
        .drop("weight")
    )


def _filter_orderable_products(risk: DataFrame) -> DataFrame:
    orderable_df = risk.filter(
        (F.col("forecast_6w_units") > 0)
        & (F.col("unit_price") > 0)
        & (F.col("cost_price") > 0)
    )
    stock = floor_at_zero("stock_on_hand").alias("usable_stock")
    return measured(
        orderable_df.select(
            "sku_id", stock, "forecast_6w_units", "unit_price", "cost_price"
        )
    )


def _select_lots_within_budget(lots: DataFrame, budget: float) -> DataFrame:
    """Select the highest-yield lots that fit the budget. The last lot may be partially filled."""
    remaining_share = MAX_BUDGET_SHARE
    for bucket, bucket_share in sorted(
        lots.groupBy("grade").agg(F.sum("share")).collect(), reverse=True
    ):
        if bucket_share > remaining_share:
            break
        remaining_share -= bucket_share
    else:
        return lots
    boundary_df = lots.filter(F.col("grade") == bucket)
    ranked_df = running_totals(
        boundary_df, [-F.col("log_yield"), "sku_id", "level"], F.col("share")
    )
    available_budget = (
        F.col("share") - (F.col("running_total") - F.lit(remaining_share))
    ).cast("double") * budget
    allocated_df = ranked_df.withColumn(
        "units", F.least("units", F.floor(available_budget / F.col("cost_price")))
    ).filter("units > 0")
    return lots.filter(F.col("grade") > bucket).unionByName(
        allocated_df.select(lots.columns)
    )
