"""Hierarchical forecast reconciliation across products, categories and the chain, using weighted least squares.

Each node has a base forecast ``b`` and a variance ``v``. The reconciled forecast ``x`` minimises the sum of
``(x - b) ** 2 / v``, subject to non-negativity and each parent equalling the sum of its children. At the optimum, each
product is adjusted by its category's ``shift`` times its own variance, or clamped at 0. Given the clamped set, the shifts
follow from three sums per category, so no matrix is built. Clamping only lowers the shifts, so a clamped product stays
clamped. The solver iterates until no more products are clamped, which takes a few iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ALL, HORIZON_WEEKS
from shelfcast.functions.accuracy import rmse, wape
from shelfcast.functions.calendar import WeekRange
from shelfcast.functions.values import floor_at_zero, or_unknown, record, total
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.patterns import smoothing_forecast
from shelfcast.sources.scratch import measured

NODE_KEYS = ("depth", "category", "sku_id")
CHAIN, CATEGORY, PRODUCT = range(3)


def compute_base_forecasts(
    weekly: DataFrame, products: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Fit exponential smoothing to each node's aggregated history, returning ``base_units`` and ``squared_error``."""
    sku_categories = products.select("sku_id", or_unknown("category").alias("category"))
    chain = products.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(_node(CHAIN)))
    )
    nodes = sku_categories.select(_explode_node_and_ancestors()).union(chain).distinct()
    node_sales = weekly.join(sku_categories, "sku_id").select(
        _explode_node_and_ancestors(), "date", "quantity"
    )
    weekly_totals = node_sales.groupBy(*NODE_KEYS, "date").agg(
        F.sum("quantity").alias("quantity")
    )
    fitted = smoothing_forecast(weekly_totals, nodes, weeks, NODE_KEYS)
    return fitted.select(
        *NODE_KEYS, F.col("forecast_6w_units").alias("base_units"), "squared_error"
    )


def reconcile(base_forecasts: DataFrame) -> DataFrame:
    """Add ``forecast_6w_units``, the closest coherent non-negative forecast, using ``1 + squared_error`` as variance."""
    nodes = measured(base_forecasts.withColumn("variance", 1 + F.col("squared_error")))
    chain, categories, products = (
        nodes.filter(F.col("depth") == depth) for depth in (CHAIN, CATEGORY, PRODUCT)
    )
    chain_base, chain_variance = chain.select("base_units", "variance").first()
    base_units = F.col("base_units")
    variance = F.col("variance")
    adjusted_units = base_units + variance * F.col("shift")

    # Per-category terms, using the base forecasts and variances summed over unclamped products.
    base_sum = F.col("base_sum")
    variance_sum = F.col("variance_sum")
    local_shift = (base_units - base_sum) / (variance + variance_sum)
    variance_ratio = variance / (variance + variance_sum)

    shifted = products.withColumn("shift", F.lit(float("inf")))
    prev_unclamped_count = None
    while True:
        category_sums = shifted.groupBy("category").agg(
            F.min("shift").alias("shift"),
            F.count_if(adjusted_units >= 0).alias("moving"),
            total(F.when(adjusted_units >= 0, base_units)).alias("base_sum"),
            total(F.when(adjusted_units >= 0, variance)).alias("variance_sum"),
        )
        category_sums = measured(category_sums.join(categories, "category"))
        unclamped_count, total_units, effective_variance = category_sums.agg(
            total("moving"),
            total(base_sum + variance_sum * local_shift),
            total(variance_sum * variance_ratio),
        ).first()
        if unclamped_count == prev_unclamped_count:
            break
        lagrange_multiplier = (total_units - chain_base) / (
            chain_variance + effective_variance
        )
        shifts = category_sums.select(
            "category",
            F.least("shift", local_shift - lagrange_multiplier * variance_ratio).alias(
                "shift"
            ),
        )
        shifted = join_dimension(products, shifts, "category")
        prev_unclamped_count = unclamped_count

    reconciled = shifted.select(
        _explode_node_and_ancestors(), floor_at_zero(adjusted_units).alias("units")
    )
    totals = reconciled.groupBy(*NODE_KEYS).agg(
        F.sum("units").alias("forecast_6w_units")
    )
    return (
        nodes.drop("variance")
        .join(totals, list(NODE_KEYS), "left")
        .fillna({"forecast_6w_units": 0})
    )


def backtest(weekly: DataFrame, products: DataFrame, weeks: WeekRange) -> DataFrame:
    """Hold out the last six weeks and compute forecast errors per ``depth`` for three methods.

    The methods are the node's base forecast (``own``), the sum of its products' base forecasts (``bottom_up``)
    and the reconciled forecast (``coherent``).
    """
    train_weeks = weeks.drop_last(HORIZON_WEEKS)
    in_holdout = weeks.tail(HORIZON_WEEKS).contains(F.col("date"))
    reconciled = measured(
        reconcile(
            compute_base_forecasts(weekly.filter(~in_holdout), products, train_weeks)
        )
    )
    holdout_sales = (
        weekly.filter(in_holdout)
        .groupBy("sku_id")
        .agg(F.sum("quantity").alias("actual"))
    )
    bottom_up = (
        reconciled.filter(F.col("depth") == PRODUCT)
        .join(holdout_sales, "sku_id", "left")
        .select(_explode_node_and_ancestors(), "actual", "base_units")
        .groupBy(*NODE_KEYS)
        .agg(total("actual").alias("actual"), F.sum("base_units").alias("summed_units"))
    )
    methods = {
        "own": "base_units",
        "bottom_up": "summed_units",
        "coherent": "forecast_6w_units",
    }
    method_forecasts = F.inline(
        F.array(
            *[
                record(method=name, units=F.col(column))
                for name, column in methods.items()
            ]
        )
    )
    actual, units = F.col("actual"), F.col("units")
    return (
        reconciled.join(bottom_up, list(NODE_KEYS))
        .select("depth", actual, method_forecasts)
        .groupBy("depth", "method")
        .agg(
            F.count("*").alias("nodes"),
            wape(actual, units).alias("wape"),
            rmse(actual, units).alias("rmse"),
        )
    )


def _node(depth: int) -> Column:
    category, sku = (
        F.col(name) if depth >= level else ALL
        for level, name in enumerate(NODE_KEYS[1:], CATEGORY)
    )
    return record(depth=depth, category=category, sku_id=sku)


def _explode_node_and_ancestors() -> Column:
    return F.inline(F.array(*map(_node, (CHAIN, CATEGORY, PRODUCT))))
