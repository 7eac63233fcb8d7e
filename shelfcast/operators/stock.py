"""Stock history per store and product, and inventory metrics that combine it with sales.

Stock changes infrequently, so the history is stored as date intervals instead of daily rows. Each store-SKU pair has
one row per day with a reading or a sale, valid until the next one. Rows per pair are bounded by the number of days.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_POLICY, HISTORY_WEEKS, HORIZON_WEEKS, RiskPolicy
from shelfcast.functions.calendar import (
    DayRange,
    WeekRange,
    date_literal,
    month_label,
    month_start,
    in_date_range,
    week_ending,
)
from shelfcast.functions.series import row_sum
from shelfcast.functions.values import floor_at_zero, or_unknown, or_zero, ratio, total
from shelfcast.operators.demand import DemandHistory, get_day_range
from shelfcast.operators.grouping import PartitionPlan
from shelfcast.operators.risk import (
    STORE_SKU_KEYS,
    build_demand_outlook,
    with_risk_scores,
)
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.schemas import STOCK_READINGS

# Minimum denominator of the daily demand rate, so that one early sale is not mistaken for steady demand.
MIN_RATE_DAYS = 56

# Number of weeks after scoring in which a product is checked for a stockout.
FOLLOW_UP_WEEKS = 4

# Stock of at least this multiple of the next six weeks' actual demand counts as overstock.
OVERSTOCK_FACTOR = 2

# Maximum false positive rate of phantom stock detection for store-SKU pairs that sell at a steady rate.
PHANTOM_STOCK_MAX_PROBABILITY = 0.0001

DAYS_PER_YEAR = 365

# Inclusive upper bound in days of each age bucket, except the oldest, which is open-ended.
AGE_LIMITS = (30, 90, 180)


def is_complete() -> Column:
    """Return a predicate that is true for readings with no null fields."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in STOCK_READINGS.names))


@dataclass(frozen=True)
class StockHistory:
    """Stock readings. Each store-SKU pair is tracked from its first complete reading to the latest one of any pair."""

    readings: DataFrame

    @cached_property
    def days(self) -> DayRange:
        """The date range in which at least one store-SKU pair is tracked."""
        return get_day_range(self.readings.filter(is_complete()), "stock_date")

    def closing_stock(self) -> DataFrame:
        """Return the last recorded ``stock`` for each store-SKU pair and ``day`` with a reading."""
        return _compute_closing_stock(self._spread.placed(self._thinned()))

    def ledger(self) -> DataFrame:
        """Return one row per store-SKU pair and interval of consecutive days with unchanged stock."""
        changes = self._changes()
        return changes.select(
            *STORE_SKU_KEYS,
            F.col("day").alias("valid_from"),
            self._last_day(_window_by_day(*STORE_SKU_KEYS)).alias("valid_to"),
            F.col("stock").alias("stock_on_hand"),
        )

    def episodes(self) -> DataFrame:
        """Return one row per stockout, with ``out_from`` and ``restocked_on`` (null if still ongoing)."""
        day_window = _window_by_day(*STORE_SKU_KEYS)
        is_out_of_stock = F.col("stock") <= 0
        return (
            self.closing_stock()
            .withColumn(
                "turns",
                is_out_of_stock
                != F.lag(is_out_of_stock, default=False).over(day_window),
            )
            .filter("turns")
            .withColumn("restocked_on", F.lead("day").over(day_window))
            .filter(is_out_of_stock)
            .select(*STORE_SKU_KEYS, F.col("day").alias("out_from"), "restocked_on")
        )

    def with_sales(self, sales: DataFrame) -> DataFrame:
        """Return each pair's intervals, from a tracked ``day`` with a reading or sale to ``last_day``, before the next.

        ``stock`` applies to the whole interval, and ``change`` is null on a pair's first row. ``sold`` is the net
        quantity on ``day``, and ``demand`` excludes returns. Rows per product are bounded by stores times days, so
        a large history is shuffled once, by product, for both this step and a join with the product master.
        """
        quantity = F.col("quantity")
        day_window = _window_by_day("sku_id", "store_id")
        lines = sales.dropna(subset=list(STORE_SKU_KEYS)).filter(
            in_date_range(F.col("sold_at"), self.days.first, self.days.last)
        )
        daily_sales = lines.groupBy(
            *STORE_SKU_KEYS, F.col("sold_at").cast("date").alias("stock_date")
        ).agg(
            F.sum(quantity).alias("sold"),
            F.sum(floor_at_zero(quantity)).alias("demand"),
        )
        partition_plan = self._spread
        if partition_plan.tasks:
            # The plan is sized from the readings alone, which do not show how many days have sales.
            partition_plan = replace(
                partition_plan,
                tasks=max(
                    2 * partition_plan.tasks, get_shuffle_partitions(sales.sparkSession)
                ),
            )
        events = _compute_closing_stock(
            partition_plan.placed(
                self._thinned().unionByName(daily_sales, allowMissingColumns=True)
            ),
            total("sold").alias("sold"),
            total("demand").alias("demand"),
        )
        forward_filled = events.withColumn(
            "stock", F.last("stock", ignorenulls=True).over(day_window)
        )
        intervals = forward_filled.withColumns(
            {
                "change": F.col("stock") - F.lag("stock").over(day_window),
                "last_day": self._last_day(day_window),
            }
        )
        return intervals.filter(F.col("stock").isNotNull())

    def chain_stock(self) -> DataFrame:
        """Return each product's chain-wide ``stock`` from ``day`` to ``last_day``, and its ``next_empty`` day."""
        deltas = (
            self._changes()
            .groupBy("sku_id", "day")
            .agg(F.sum(F.coalesce("change", "stock")).alias("change"))
        )
        day_window = _window_by_day("sku_id")
        levels = deltas.withColumns(
            {
                "stock": F.sum("change").over(day_window),
                "last_day": self._last_day(day_window),
            }
        )
        future_window = (
            Window.partitionBy("sku_id")
            .orderBy(F.desc("day"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return levels.withColumn(
            "next_empty",
            F.min(F.when(F.col("stock") <= 0, F.col("day"))).over(future_window),
        )

    @cached_property
    def _spread(self) -> PartitionPlan:
        return PartitionPlan.of(self.readings, ["sku_id"])

    def _thinned(self) -> DataFrame:
        """Return the complete readings, with skewed products reduced to the latest reading per store and day."""
        latest_aggs = F.max_by("stock_on_hand", "entry_id").alias(
            "stock_on_hand"
        ), F.max("entry_id").alias("entry_id")
        complete = self.readings.filter(is_complete()).select(STOCK_READINGS.names)
        return self._spread.thinned(
            complete,
            lambda skewed: skewed.groupBy(*STORE_SKU_KEYS, "stock_date").agg(
                *latest_aggs
            ),
        )

    def _changes(self) -> DataFrame:
        change = F.col("stock") - F.lag("stock").over(_window_by_day(*STORE_SKU_KEYS))
        closing = self.closing_stock().withColumn("change", change)
        return closing.filter(~F.col("change").eqNullSafe(0))

    def _last_day(self, day_window: WindowSpec) -> Column:
        return F.coalesce(
            F.date_sub(F.lead("day").over(day_window), 1), date_literal(self.days.last)
        )


def reconcile_stock(
    stock: StockHistory, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return units sold, received and missing without a sale (shrinkage) per store and month."""
    net_inflow = F.col("change") + F.col("sold")
    is_first = F.col("change").isNull()
    intervals = stock.with_sales(sales).join(
        products.select("sku_id", "cost_price"), "sku_id", "left"
    )
    # A pair's first day has no prior stock to compare with. Keep it, without metrics, to mark the store's first month.
    reporting_date = F.when(is_first, F.date_add("day", 1)).otherwise(F.col("day"))
    metrics = {
        "sold_units": F.when(~is_first, F.col("sold")),
        "received_units": floor_at_zero(net_inflow),
        "missing_units": floor_at_zero(-net_inflow),
        "missing_cost": floor_at_zero(-net_inflow) * F.col("cost_price"),
        "stock_change": F.col("change"),
    }
    active_months = (
        intervals.filter(reporting_date <= date_literal(stock.days.last))
        .groupBy("store_id", month_start(reporting_date).alias("eventful"))
        .agg(*[total(value).alias(name) for name, value in metrics.items()])
    )
    next_active_month = F.lead("eventful").over(
        Window.partitionBy("store_id").orderBy("eventful")
    )
    fill_until = F.coalesce(
        F.date_sub(next_active_month, 1), date_literal(stock.days.last)
    )
    months = active_months.withColumn("until", fill_until).withColumn(
        "month", _explode_months(F.col("eventful"), F.col("until"))
    )
    return months.select(
        "store_id",
        month_label(F.col("month")).alias("month"),
        *[
            F.when(F.col("month") == F.col("eventful"), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in metrics
        ],
    )


def compute_turnover(
    stock: StockHistory, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the in-stock rate, average stock value and annualized inventory turnover per category and month."""
    costs = products.select(
        "sku_id", or_unknown("category").alias("category"), "cost_price"
    )
    intervals = stock.with_sales(sales).join(costs, "sku_id")
    month, cost = F.col("month"), F.col("cost_price")
    tracked_days = _overlap_days(
        F.col("day"), F.col("last_day"), month, F.last_day(month)
    )
    sold_units = F.when(month_start(F.col("day")) == month, F.col("sold"))
    ledger_days = _overlap_days(
        date_literal(stock.days.first),
        date_literal(stock.days.last),
        month,
        F.last_day(month),
    )
    return (
        intervals.withColumn("month", _explode_months(F.col("day"), F.col("last_day")))
        .groupBy("category", "month")
        .agg(
            F.sum(tracked_days).alias("tracked_days"),
            ratio(
                total(F.when(F.col("stock") > 0, tracked_days)), F.sum(tracked_days)
            ).alias("in_stock_share"),
            (total(floor_at_zero("stock") * cost * tracked_days) / ledger_days).alias(
                "avg_stock_value"
            ),
            total(sold_units).alias("sold_units"),
            total(sold_units * cost).alias("cost_of_sales"),
        )
        .withColumn(
            "annual_turns",
            ratio("cost_of_sales", "avg_stock_value") * DAYS_PER_YEAR / ledger_days,
        )
        .withColumn("month", month_label(month))
    )


def compute_stock_ageing(
    stock: StockHistory, products: DataFrame, age_limits: Sequence[int] = AGE_LIMITS
) -> DataFrame:
    """Return units by age bucket, and the cost of the oldest bucket, for each store-SKU pair with ending stock.

    Assumes FIFO: every increase is a delivery, every decrease consumes the oldest units, and negative stock counts as
    zero. The remaining units are thus the newest, so they are allocated to deliveries without replaying the decreases.
    """
    level = floor_at_zero("stock")
    age = F.col("age")
    remaining = F.col("left")
    desc_window = Window.partitionBy("sku_id", "store_id").orderBy(F.desc("day"))
    future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    unallocated = F.first(level).over(desc_window) - or_zero(
        F.sum("received").over(future_window)
    )
    lots = (
        stock.closing_stock()
        .withColumn(
            "received",
            floor_at_zero(level - F.lead(level, default=0).over(desc_window)),
        )
        .withColumn("left", F.least("received", unallocated))
        .withColumn("age", F.datediff(date_literal(stock.days.last), "day"))
        .filter(remaining > 0)
    )
    oldest_bucket = f"units_over_{age_limits[-1]}"
    buckets = {
        f"units_{low + 1}_{high}": age.between(low + 1, high)
        for low, high in pairwise([-1, *age_limits])
    }
    ageing = lots.groupBy(*STORE_SKU_KEYS).agg(
        F.sum(remaining).alias("stock_on_hand"),
        *[
            total(F.when(in_bucket, remaining)).alias(name)
            for name, in_bucket in {
                **buckets,
                oldest_bucket: age > age_limits[-1],
            }.items()
        ],
        F.min("day").alias("oldest_received"),
        ratio(F.sum(remaining.cast("double") * age), F.sum(remaining)).alias(
            "mean_age_days"
        ),
    )
    with_cost = ageing.join(products.select("sku_id", "cost_price"), "sku_id", "left")
    return with_cost.select(
        *ageing.columns,
        (F.col(oldest_bucket) * or_zero("cost_price")).alias("aged_value"),
    )


def stockout_durations(stock: StockHistory, products: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of stockouts lasting longer than ``days_out``, per category.

    ``still_open`` stockouts are right-censored, since dropping them would exclude the longest ones. They count as
    ``at_risk`` only on the days observed. Products missing from the master get the category ``Unknown``.
    """
    is_restocked = F.col("restocked_on").isNotNull()
    days_out = F.datediff(
        F.coalesce("restocked_on", date_literal(stock.days.last)), "out_from"
    ).alias("days_out")
    category_window = Window.partitionBy("category")
    days_out_desc = F.desc("days_out")
    return (
        stock.episodes()
        .groupBy("sku_id", days_out)
        .agg(
            F.count_if(is_restocked).alias("restocked"),
            F.count_if(~is_restocked).alias("still_open"),
        )
        .join(products.select("sku_id", "category"), "sku_id", "left")
        .groupBy(or_unknown("category").alias("category"), "days_out")
        .agg(
            F.sum("restocked").alias("restocked"),
            F.sum("still_open").alias("still_open"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("restocked") + F.col("still_open")).over(
                category_window.orderBy(days_out_desc)
            ),
        )
        .withColumn(
            "share_still_out",
            F.product(1 - ratio("restocked", "at_risk")).over(
                category_window.orderBy("days_out")
            ),
        )
    )


def estimate_weekly_lost_sales(
    stock: StockHistory, sales: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Return a ``losses`` map per product, from each week with a stockout to its ``out_store_days`` and ``lost_units``.

    A stockout day has no closing stock and no demand. Its lost units are the pair's mean demand on its other days.
    """
    start_date = F.greatest("day", date_literal(weeks.first - timedelta(days=6)))
    end_date = F.least("last_day", date_literal(weeks.last))
    intervals = stock.with_sales(sales).filter(start_date <= end_date)
    stockout_start = F.date_add(start_date, (F.col("demand") > 0).cast("int"))
    pair_window = Window.partitionBy(*STORE_SKU_KEYS)
    stockout_days = F.when(
        F.col("stock") <= 0, F.datediff(end_date, stockout_start) + 1
    ).otherwise(0)
    available_days = F.sum(F.datediff(end_date, start_date) + 1 - stockout_days).over(
        pair_window
    )
    with_rate = intervals.withColumn(
        "rate",
        F.sum("demand").over(pair_window)
        / F.greatest(available_days, F.lit(MIN_RATE_DAYS)),
    )

    week_ends = F.sequence(
        week_ending(stockout_start), week_ending(end_date), F.expr("interval 7 days")
    )
    overlap_days = _overlap_days(
        stockout_start, end_date, F.date_sub("week", 6), F.col("week")
    )
    loss = F.struct(
        F.sum(overlap_days).alias("out_store_days"),
        F.sum(overlap_days * F.col("rate")).alias("lost_units"),
    )
    return (
        with_rate.filter(stockout_days > 0)
        .withColumn("week", F.explode(week_ends))
        .groupBy("sku_id", "week")
        .agg(loss.alias("loss"))
        .groupBy("sku_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "loss"))).alias("losses")
        )
    )


def corrected_demand(history: DemandHistory) -> DataFrame:
    """Add lost sales to weekly demand. ``history`` must include ``losses`` from :func:`estimate_weekly_lost_sales`."""
    weekly = history.by_week().withColumn("loss", F.try_element_at("losses", "date"))
    lost_units = or_zero("loss.lost_units")
    return weekly.select(
        "sku_id",
        F.col("date").alias("week"),
        or_zero("loss.out_store_days").alias("out_store_days"),
        F.col("quantity").alias("sold_units"),
        lost_units.alias("lost_units"),
        (F.col("quantity") + lost_units).alias("corrected_units"),
        (lost_units * or_zero("unit_price")).alias("lost_revenue"),
    )


def detect_phantom_stock(
    stock: StockHistory,
    sales: DataFrame,
    max_probability: float = PHANTOM_STOCK_MAX_PROBABILITY,
) -> DataFrame:
    """Return store-SKU pairs that have ending stock on record but have not sold for an implausibly long time.

    A day is available if it has stock or demand, and ``silent_days`` counts the available days after the last sale.
    At a steady rate, the ``selling_days`` could fall on any available days. ``chance`` is an upper bound on the
    probability that none falls on a silent day, so a single old sale is weak evidence and stockout days are ignored.
    """
    day = F.col("day")
    last_day = F.col("last_day")
    last_sale = F.col("last_sale")
    has_demand = F.col("demand") > 0
    in_stock = F.col("stock") > 0
    available_days = F.when(in_stock, F.datediff(last_day, day) + 1).otherwise(
        has_demand.cast("int")
    )
    silent_days = F.when(
        in_stock & (day >= last_sale), available_days - has_demand.cast("int")
    )
    pair_stats = (
        stock.with_sales(sales)
        .withColumn(
            "last_sale",
            F.max(F.when(has_demand, day)).over(Window.partitionBy(*STORE_SKU_KEYS)),
        )
        .groupBy(*STORE_SKU_KEYS, "last_sale")
        .agg(
            F.max_by("stock", day).alias("stock_on_hand"),
            F.count_if(has_demand).alias("selling_days"),
            F.sum(available_days).alias("available_days"),
            total(silent_days).alias("silent_days"),
        )
        .withColumn(
            "chance", F.pow(1 - ratio("silent_days", "available_days"), "selling_days")
        )
    )
    return pair_stats.filter(
        (F.col("stock_on_hand") > 0) & (F.col("chance") < max_probability)
    )


def backtest_risk(
    stock: StockHistory, history: DemandHistory, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score each past week using point-in-time stock and demand, and count the actual outcomes per action."""
    weeks = history.weeks
    units = F.col("units")
    origin = F.col("origin")
    level = F.col("stock_on_hand")
    first_index = F.greatest(weeks.index_of(F.col("day")), F.lit(HISTORY_WEEKS - 1))
    last_index = F.least(
        weeks.index_of(F.date_sub("last_day", 6)),
        F.lit(weeks.count - 1 - HORIZON_WEEKS),
    )
    levels = (
        stock.chain_stock()
        .filter(first_index <= last_index)
        .withColumnRenamed("stock", "stock_on_hand")
    )
    series = history.rows.select("sku_id", "units", "unit_price", "cost_price")
    index = F.col("index")

    def sum_future_demand(num_weeks: int) -> Column:
        return row_sum(
            [F.get(units, index + offset) for offset in range(1, num_weeks + 1)]
        )

    snapshots = levels.join(series, "sku_id").withColumn(
        "index", F.explode(F.sequence(first_index, last_index))
    )
    snapshots = snapshots.withColumns(
        {
            "origin": weeks.sunday_at(index),
            "short": sum_future_demand(FOLLOW_UP_WEEKS) > level,
            "overstocked": (level > 0)
            & (level >= OVERSTOCK_FACTOR * sum_future_demand(HORIZON_WEEKS)),
            "units": F.array(
                *[F.get(units, index - lag) for lag in reversed(range(HISTORY_WEEKS))]
            ),
        }
    )
    stays_out_of_stock = (level <= 0) & (origin < F.col("last_day"))
    has_stockout = stays_out_of_stock | (
        F.datediff("next_empty", origin) <= 7 * FOLLOW_UP_WEEKS
    )
    return (
        with_risk_scores(
            build_demand_outlook(
                DemandHistory(snapshots, WeekRange(count=HISTORY_WEEKS))
            ),
            policy,
        )
        .groupBy("origin", "action")
        .agg(
            F.count("*").alias("skus"),
            total("sales_at_risk").alias("sales_at_risk"),
            F.count_if(has_stockout).alias("ran_out_skus"),
            F.count_if("short").alias("short_skus"),
            F.count_if("overstocked").alias("overstocked_skus"),
        )
    )


def _window_by_day(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def _compute_closing_stock(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    grouped = readings.groupBy(*STORE_SKU_KEYS, F.col("stock_date").alias("day"))
    return grouped.agg(
        F.max_by("stock_on_hand", "entry_id").alias("stock"), *extra_aggs
    )


def _explode_months(start: Column, end: Column) -> Column:
    return F.explode(
        F.sequence(month_start(start), month_start(end), F.expr("interval 1 month"))
    )


def _overlap_days(
    start: Column, end: Column, other_start: Column, other_end: Column
) -> Column:
    return F.datediff(F.least(end, other_end), F.greatest(start, other_start)) + 1
