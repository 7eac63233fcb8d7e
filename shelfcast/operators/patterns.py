"""The shape of each product's demand, and the smoothing forecasts that suit sparse or drifting series."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HISTORY_WEEKS, HORIZON_WEEKS
from shelfcast.functions.calendar import WeekRange
from shelfcast.functions.series import row_sum
from shelfcast.functions.values import exact, floor_at_zero, or_zero, ratio, record
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.features import lag_columns, build_weekly_features
from shelfcast.session import estimate_expansion_partitions

# Cut-offs of the Syntetos-Boylan demand classification, in hundredths so that they compare exactly.
SPARSE_INTERVAL = 132
VARIABLE_CV_SQUARED = 49

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))

# Squared errors that differ by less than this share count as equal.
ERROR_TOLERANCE = 1e-9


def detect_demand_spikes(history: DemandHistory, deviations: int = 3) -> DataFrame:
    """The weeks whose quantity is more than ``deviations`` standard deviations above the eight weeks before."""
    size, quantity = HISTORY_WEEKS, F.col("quantity")
    excess = quantity - F.col("roll_mean_8")
    spread = F.col("roll_std_8")
    # A square root cannot tell "on the limit" from "just above it". Doubles settle the clear cases; the close
    # ones are settled in whole numbers, with both sides of the comparison squared.
    earlier = [exact(value) for value in lag_columns()]
    earlier_sum = row_sum(earlier)
    earlier_squares = row_sum([value * value for value in earlier])
    lead = exact(quantity) * size - earlier_sum
    above = (
        lead * lead * (size - 1)
        > (earlier_squares * size - earlier_sum * earlier_sum) * size * deviations**2
    )
    z_score = ratio(excess, spread)
    is_spike = F.when(F.abs(z_score - deviations) < 0.001, above).otherwise(
        z_score > deviations
    )
    spike = record(
        week=F.col("date"),
        quantity=quantity,
        roll_mean_8=F.col("roll_mean_8"),
        roll_std_8=spread,
        z_score=z_score,
    )
    # A filter would get its own copy of every feature expression; a generator reuses the computed columns.
    weeks = build_weekly_features(history, history.weeks.drop_first(size))
    return weeks.select("sku_id", F.inline(F.when(is_spike, F.array(spike))))


def demand_intermittency(
    weekly: DataFrame, products: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Class each product as smooth, intermittent, erratic or lumpy, by how often and how evenly it sells."""
    quantity = exact("quantity")
    moments = (
        weekly.filter(F.col("quantity") > 0)
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("count"),
            (weeks.count - weeks.index_of(F.min("date"))).alias("span"),
            F.sum(quantity).alias("sum"),
            F.sum(quantity * quantity).alias("squares"),
        )
    )
    count = F.col("count")
    squared_sum = F.col("sum") * F.col("sum")
    scatter = F.col("squares") * count - squared_sum
    sparse = F.col("span") * 100 >= count * SPARSE_INTERVAL
    variable = scatter * 100 >= squared_sum * VARIABLE_CV_SQUARED
    pattern = (
        F.when(count.isNull(), "no_demand")
        .when(sparse & variable, "lumpy")
        .when(sparse, "intermittent")
        .when(variable, "erratic")
        .otherwise("smooth")
    )
    return products.join(moments, "sku_id", "left").select(
        "sku_id",
        or_zero(count).cast("int").alias("demand_weeks"),
        ratio("span", count).alias("mean_interval"),
        ratio(scatter, squared_sum).alias("cv_squared"),
        pattern.alias("pattern"),
    )


def croston_forecast(
    weekly: DataFrame, products: DataFrame, weeks: WeekRange, alpha: float = 0.1
) -> DataFrame:
    """Croston's method: smooth the size of a sale and the weeks between sales apart, and forecast their ratio."""
    sold = _collect_ordered_sales(weekly.filter(F.col("quantity") > 0), weeks)

    def update(state: Column, sale: Column) -> Column:
        return record(
            week=sale["week"],
            size=(1 - alpha) * state["size"] + alpha * sale["size"],
            interval=(1 - alpha) * state["interval"]
            + alpha * (sale["week"] - state["week"]),
        )

    first = F.get("sales", 0)
    start = record(week=first["week"], size=first["size"], interval=first["week"])
    smoothed = sold.select(
        "sku_id",
        F.size("sales").alias("demand_weeks"),
        F.aggregate(F.slice("sales", 2, F.size("sales")), start, update).alias("state"),
    )
    size = F.col("state.size")
    interval = F.col("state.interval")
    return products.join(smoothed, "sku_id", "left").select(
        "sku_id",
        or_zero("demand_weeks").alias("demand_weeks"),
        size.alias("demand_size"),
        interval.alias("demand_interval"),
        or_zero(HORIZON_WEEKS * size / interval).alias("forecast_6w_units"),
    )


def smoothing_forecast(
    weekly: DataFrame,
    products: DataFrame,
    weeks: WeekRange,
    keys: Sequence[str] = ("sku_id",),
) -> DataFrame:
    """Exponential smoothing with, for each product, the smallest weight that minimises its one-week-ahead error.

    Only weeks with sales are visited. In a run of empty weeks the level decays geometrically and is itself the
    error, so the whole run is one step. With other ``keys``, the series need not be products.
    """

    def fit(weight: Column) -> Column:
        alpha, kept = weight["alpha"], weight["kept"]

        def skip_to(state: Column, week: Column | int) -> Column:
            level = state["level"] * F.exp(
                weight["log_kept"] * (week - state["week"] - 1)
            )
            idle_error = (F.pow(state["level"], 2) - F.pow(level, 2)) / (
                1 - kept * kept
            )
            return record(alpha=alpha, level=level, error=state["error"] + idle_error)

        def update(state: Column, sale: Column) -> Column:
            before = skip_to(state, sale["week"])
            level = alpha * sale["size"] + kept * before["level"]
            error = before["error"] + F.pow(sale["size"] - before["level"], 2)
            opening = record(week=sale["week"], level=sale["size"], error=0.0)
            return F.when(sale["week"] == 1, opening).otherwise(
                record(week=sale["week"], level=level, error=error)
            )

        start = record(week=1.0, level=0.0, error=0.0)
        return F.aggregate(
            F.coalesce("sales", F.array()),
            start,
            update,
            lambda end: skip_to(end, weeks.count + 1),
        )

    series = products.join(
        _collect_ordered_sales(weekly, weeks, keys), list(keys), "left"
    )
    weights = [
        record(alpha=alpha, kept=1 - alpha, log_kept=math.log(1 - alpha))
        for alpha in SMOOTHING_WEIGHTS
    ]
    fitted = series.select(*keys, F.transform(F.array(*weights), fit).alias("fits"))
    lowest = F.array_min("fits.error")
    best = F.get(
        F.filter("fits", lambda fit: fit["error"] <= lowest * (1 + ERROR_TOLERANCE)), 0
    )
    return fitted.withColumn("best", best).select(
        *keys,
        "best.alpha",
        F.col("best.error").alias("squared_error"),
        floor_at_zero(HORIZON_WEEKS * F.col("best.level")).alias("forecast_6w_units"),
    )


def _collect_ordered_sales(
    weekly: DataFrame, weeks: WeekRange, keys: Sequence[str] = ("sku_id",)
) -> DataFrame:
    """Per product, the array ``sales`` of its ``week`` numbers (from 1) and their quantities (``size``)."""
    sale = record(
        week=(weeks.index_of(F.col("date")) + 1).cast("double"),
        size=F.col("quantity").cast("double"),
    )
    spread = weekly.repartition(estimate_expansion_partitions(weekly), *keys)
    return spread.groupBy(*keys).agg(F.sort_array(F.collect_list(sale)).alias("sales"))
