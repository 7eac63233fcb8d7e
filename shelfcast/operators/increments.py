"""Incremental aggregates for a batch of new sales lines. All metrics are additive across batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ALL
from shelfcast.functions.calendar import month_label, month_start, week_ending
from shelfcast.functions.values import (
    combined_line_totals,
    line_totals,
    or_unknown,
    record,
)
from shelfcast.operators.demand import filter_demand_lines
from shelfcast.operators.reporting import DISTINCT_COUNT_COLUMNS


def aggregate_daily_store_sales(sales: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by ``sale_day`` and store. Lines without a timestamp are excluded."""
    day = F.col("sold_at").cast("date").alias("sale_day")
    store = or_unknown("store_id").alias("store_id")
    return (
        sales.filter(F.col("sold_at").isNotNull())
        .groupBy(day, store)
        .agg(*line_totals())
    )


def aggregate_weekly_sku_sales(sales: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by ``sku_id`` and ``week``."""
    return (
        filter_demand_lines(sales)
        .groupBy("sku_id", week_ending(F.col("sold_at")).alias("week"))
        .agg(*line_totals())
    )


def new_members(raw_sales: DataFrame) -> DataFrame:
    """Emit the IDs of each ``kind`` first seen in each micro-batch, per ``month`` and for all time (a null month).

    The state store tracks the first and last batch timestamps per ID, which are equal only in its first batch.
    Unlike ``dropDuplicates``, this aggregation combines duplicates map-side, so hot keys do not skew the shuffle.
    """
    ids = F.inline(
        F.array(
            *[
                record(kind=kind, member=F.col(column))
                for kind, column in DISTINCT_COUNT_COLUMNS.items()
            ]
        )
    )
    return (
        raw_sales.select(month_start(F.col("sold_at")).alias("month"), ids)
        .filter(F.col("member").isNotNull())
        .select(
            _explode_month_and_all_time(),
            "kind",
            "member",
            F.current_timestamp().alias("batch_time"),
        )
        .groupBy("month", "kind", "member")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def compute_period_kpis(new_sales: DataFrame, members: DataFrame) -> DataFrame:
    """Compute sales KPIs per ``period`` from a batch's new lines and its :func:`new_members` output."""
    period = F.coalesce(month_label(F.col("month")), F.lit(ALL)).alias("period")
    sales_totals = (
        new_sales.groupBy(month_start(F.col("sold_at")).alias("month"))
        .agg(*line_totals())
        .select(_explode_month_and_all_time(), "line_count", "units", "revenue")
        .groupBy(period)
        .agg(*combined_line_totals())
        .withColumnRenamed("line_count", "transactions")
    )
    id_counts = members.groupBy(period).agg(
        *[
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in DISTINCT_COUNT_COLUMNS
        ]
    )
    return sales_totals.join(id_counts, "period", "left").fillna(0)


def _explode_month_and_all_time() -> Column:
    return F.explode(F.array_distinct(F.array("month", F.lit(None)))).alias("month")
