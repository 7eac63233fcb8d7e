"""Weekly demand per product.

Demand is sparse for most products, so zero-sales weeks are never shuffled. Sales are first aggregated by product
and week, then collected into one row per product with a dense ``units`` array. The array size is bounded by the
number of weeks, regardless of the number of sales lines. Features and forecasts are projections of these rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import BEST_SELLER_COUNT
from shelfcast.errors import InputError
from shelfcast.functions.calendar import DayRange, WeekRange, week_ending
from shelfcast.functions.series import fill_gaps, value_at
from shelfcast.functions.values import or_zero, record, total
from shelfcast.operators.ranking import select_top_n, with_row_numbers
from shelfcast.session import estimate_expansion_partitions
from shelfcast.sources.scratch import checkpoint

FOREST = "forest"
MOVING_AVERAGE = "moving_average"
NO_METHOD = "none"

SERIES_PER_TASK = 10_000


@dataclass(frozen=True)
class DemandHistory:
    """One row per series, with a ``units`` array holding the quantity for each week in ``weeks``."""

    rows: DataFrame
    weeks: WeekRange

    def latest(self, count: int) -> list[Column]:
        """Return up to ``count`` of the most recent quantities, oldest first."""
        return self.padded(min(count, self.weeks.count))

    def padded(self, count: int) -> list[Column]:
        """Return the last ``count`` quantities, oldest first, left-padded with zeros if the history is shorter."""
        return [
            value_at(F.col("units"), index)
            for index in range(self.weeks.count - count, self.weeks.count)
        ]

    @staticmethod
    def total() -> Column:
        """Sum a series' quantities over all weeks."""
        return F.aggregate(
            "units", F.lit(0).cast("long"), lambda acc, quantity: acc + quantity
        )

    def drop_last(self, weeks: int) -> DemandHistory:
        """Return the history without its last ``weeks`` weeks."""
        remaining_weeks = self.weeks.drop_last(weeks)
        return DemandHistory(
            self.rows.withColumn("units", F.slice("units", 1, remaining_weeks.count)),
            remaining_weeks,
        )

    def checkpointed(self) -> DemandHistory:
        """Checkpoint the history to avoid recomputation in jobs that read it several times."""
        return DemandHistory(checkpoint(self.rows), self.weeks)

    def by_week(self, span: WeekRange | None = None) -> DataFrame:
        """Explode to one row per series and week in ``span`` (default: all), adding ``week_index``, ``date``, ``quantity``."""
        index = F.col("week_index")
        return self.rows.withColumn(
            "week_index", F.explode(self.weeks.indexes(span))
        ).withColumns(
            {"date": self.weeks.sunday_at(index), "quantity": F.get("units", index)}
        )


def get_day_range(rows: DataFrame, column: str = "sold_at") -> DayRange:
    """Return the day range between the minimum and maximum of a date or timestamp column."""
    return DayRange.between(
        *rows.agg(F.min(column).cast("date"), F.max(column).cast("date")).first()
    )


def demand_weeks(sales: DataFrame) -> WeekRange:
    """Return the week range covering the dated sales of all SKUs, including those missing from the product master."""
    return WeekRange.covering(get_day_range(filter_demand_lines(sales)))


def require_weeks(weeks: WeekRange, min_weeks: int) -> None:
    """Raise ``InputError`` if the sales span too few weeks to both train and test a model."""
    if weeks.count < min_weeks:
        raise InputError(
            f"The job needs at least {min_weeks} weeks of sales, but these span {weeks.count}."
        )


def filter_demand_lines(sales: DataFrame) -> DataFrame:
    """Keep the sales lines that count as demand: those with a non-null timestamp and SKU."""
    return sales.filter(F.col("sold_at").isNotNull() & F.col("sku_id").isNotNull())


def weekly_units(sales: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Sum ``quantity`` by ``sku_id`` and week (``date``), without filling gaps.

    With ``keep_undated``, lines without a timestamp are grouped under a null date, so the result sums to all-time units.
    """
    lines = (
        sales.filter(F.col("sku_id").isNotNull())
        if keep_undated
        else filter_demand_lines(sales)
    )
    return lines.groupBy("sku_id", week_ending(F.col("sold_at")).alias("date")).agg(
        total("quantity").alias("quantity")
    )


def build_demand_history(
    weekly: DataFrame, products: DataFrame, weeks: WeekRange, width: int | None = None
) -> DemandHistory:
    """Build a zero-filled series over ``weeks`` for every product. SKUs missing from ``products`` are dropped.

    ``width`` is the number of partitions. The default is sized for exploding the result to one row per week.
    """
    width = width or estimate_expansion_partitions(products)
    entry = record(index=weeks.index_of(F.col("date")), value=F.col("quantity"))
    sparse_series = (
        weekly.filter(weeks.contains(F.col("date")))
        .repartition(width, "sku_id")
        .groupBy("sku_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("units"))
    )
    rows = products.repartition(width, "sku_id").join(sparse_series, "sku_id", "left")
    return DemandHistory(
        rows.withColumn("units", fill_gaps(F.col("units"), weeks.count)), weeks
    )


def build_short_history(
    sales: DataFrame,
    series: DataFrame,
    weeks: WeekRange,
    keys: Sequence[str] = ("sku_id",),
) -> DemandHistory:
    """Like :func:`build_demand_history` for short ranges: filter to ``weeks`` and sum them in a single aggregation."""
    lines = sales.filter(weeks.contains(F.col("sold_at"))).withColumn(
        "_week", weeks.index_of(F.col("sold_at"))
    )
    weekly_sums = [
        total(F.when(F.col("_week") == index, F.col("quantity")))
        for index in range(weeks.count)
    ]
    demand = lines.groupBy(*keys).agg(F.array(*weekly_sums).alias("units"))
    zeros = F.array_repeat(F.lit(0).cast("long"), weeks.count)
    return DemandHistory(
        series.join(demand, list(keys), "left").withColumn(
            "units", F.coalesce("units", zeros)
        ),
        weeks,
    )


def build_active_range_history(
    sales: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return ``units`` per ``sku_id`` and ``week``, zero-filled only between each SKU's first and last sale.

    If ``products`` is given, SKUs missing from it are dropped.
    """
    weekly = weekly_units(sales)
    if products is not None:
        weekly = weekly.join(products.select("sku_id"), "sku_id")
    next_sale = F.lead("date").over(Window.partitionBy("sku_id").orderBy("date"))
    weekly = weekly.repartition(estimate_expansion_partitions(sales), "sku_id")
    spans = weekly.withColumn(
        "weeks_after", or_zero(F.datediff(next_sale, "date") / 7 - 1).cast("int")
    )
    offset = F.col("offset")
    return spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "weeks_after"))
    ).select(
        "sku_id",
        F.date_add("date", offset * 7).alias("week"),
        F.when(offset == 0, F.col("quantity")).otherwise(0).alias("units"),
    )


def compute_sku_volume(sales: DataFrame) -> DataFrame:
    """Compute all-time ``units`` per ``sku_id`` from sales lines or weekly totals."""
    return (
        sales.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(total("quantity").alias("units"))
    )


def select_top_skus(volume: DataFrame, count: int = BEST_SELLER_COUNT) -> DataFrame:
    """Return the top ``count`` SKUs by units, with their ``sales_rank``. Ties are broken by ascending ``sku_id``."""
    return select_top_n(volume, [-F.col("units"), "sku_id"], count, "sales_rank")


def flag_best_sellers(
    products: DataFrame, volume: DataFrame, count: int = BEST_SELLER_COUNT
) -> DataFrame:
    """Add a ``best_seller`` flag for the top ``count`` SKUs. SKUs missing from ``products`` count toward the limit."""
    top_skus = select_top_skus(volume, count).select(
        "sku_id", F.lit(True).alias("best_seller")
    )
    return products.join(F.broadcast(top_skus), "sku_id", "left").fillna(
        {"best_seller": False}
    )


def build_best_seller_history(
    sales: DataFrame,
    products: DataFrame,
    weeks: WeekRange,
    count: int = BEST_SELLER_COUNT,
    weekly: DataFrame | None = None,
) -> DemandHistory:
    """Build the history of the ``products`` that rank in the top ``count`` SKUs, checkpointed for reuse.

    Pass ``weekly`` to reuse a materialised :func:`weekly_units` result, which must include undated sales.
    """
    weekly = (
        checkpoint(weekly_units(sales, keep_undated=True)) if weekly is None else weekly
    )
    top_skus = F.broadcast(
        select_top_skus(compute_sku_volume(weekly), count).select("sku_id")
    )
    top_weekly, top_products = (
        df.join(top_skus, "sku_id", "left_semi") for df in (weekly, products)
    )
    return build_demand_history(
        top_weekly, top_products, weeks, math.ceil(count / SERIES_PER_TASK)
    ).checkpointed()


def select_top_series(
    history: DemandHistory, count: int = BEST_SELLER_COUNT
) -> DemandHistory:
    """Return the top ``count`` series by total units in the history. Ties are broken by ascending ``sku_id``."""
    with_totals = history.rows.withColumn("sold", history.total())
    return DemandHistory(
        with_totals.orderBy(F.desc("sold"), "sku_id").limit(count).drop("sold"),
        history.weeks,
    )


def assign_forecast_methods(
    volume: DataFrame, products: DataFrame, count: int = BEST_SELLER_COUNT
) -> DataFrame:
    """Rank the SKUs with sales, and assign a forecast method to every SKU in ``volume`` or ``products``."""
    ranked = with_row_numbers(volume, [F.desc("units"), "sku_id"]).withColumnRenamed(
        "position", "sales_rank"
    )
    listed_skus = products.select("sku_id", F.lit(True).alias("listed"))
    method = (
        F.when(F.col("listed").isNull(), NO_METHOD)
        .when(F.col("sales_rank") <= count, FOREST)
        .otherwise(MOVING_AVERAGE)
    )
    return ranked.join(listed_skus, "sku_id", "full").select(
        "sku_id", or_zero("units").alias("units"), "sales_rank", method.alias("method")
    )
