"""Compute the changes that an incremental load makes to the weekly demand table."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HISTORY_WEEKS
from shelfcast.functions.calendar import DayRange, WeekRange, date_literal, week_ending
from shelfcast.functions.values import or_zero, total
from shelfcast.operators.demand import (
    filter_demand_lines,
    get_day_range,
    build_demand_history,
)
from shelfcast.operators.features import HISTORY_FEATURES, build_weekly_features

# Approximate upper and lower bounds on the number of demand rows each task builds, sorts and writes.
MOST_ROWS_PER_TASK = 2_000_000
FEWEST_ROWS_PER_TASK = 200_000


def is_posted_by(day: date) -> Column:
    """Return whether a line was posted by the end of ``day``."""
    return F.col("posted_at") < F.date_add(date_literal(day), 1).cast("timestamp_ntz")


def collect_sale_weeks(sales: DataFrame) -> list[date]:
    """Collect the sorted week-ending Sundays of weeks with demand. The result size is bounded by the date range."""
    return sorted(
        row[0]
        for row in filter_demand_lines(sales)
        .select(week_ending(F.col("sold_at")))
        .distinct()
        .collect()
    )


def compute_load_deltas(
    sales: DataFrame,
    loaded_units: DataFrame,
    week_ends: Sequence[date] | None,
    load_id: int,
) -> DataFrame:
    """Compute line count and quantity deltas between ``sales`` and previous loads, per SKU and week.

    Weekly totals are fully recomputed, so late-arriving and redelivered lines need no special handling.

    Args:
        week_ends: Sundays of weeks that may have changed, ascending; ``None`` for all. Other weeks' sales are not read.
    """

    def filter_to_weeks(df: DataFrame, time_col: Column) -> DataFrame:
        if week_ends is None:
            return df
        span = WeekRange.covering(
            DayRange.between(min(week_ends, default=None), max(week_ends, default=None))
        )
        return df.filter(
            span.contains(time_col)
            & span.index_of(time_col).isin(list(map(span.position, week_ends)))
        )

    sold_at = F.col("sold_at")
    current = filter_to_weeks(filter_demand_lines(sales), sold_at).select(
        "sku_id", week_ending(sold_at), F.lit(1), "quantity"
    )
    reversals = filter_to_weeks(loaded_units, F.col("date")).select(
        "sku_id", "date", -F.col("line_count"), -F.col("quantity")
    )
    deltas = (
        current.union(reversals)
        .toDF("sku_id", "date", "line_count", "quantity")
        .groupBy("sku_id", "date")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("quantity").alias("quantity"),
            F.lit(load_id).alias("load"),
        )
    )
    return deltas.filter((F.col("line_count") != 0) | (F.col("quantity") != 0))


def get_loaded_week_range(loaded_units: DataFrame) -> WeekRange:
    """Return the range from the first to the last week with a positive net line count across the given loads."""
    line_counts = loaded_units.groupBy("date").agg(
        F.sum("line_count").alias("line_count")
    )
    return WeekRange.covering(
        get_day_range(line_counts.filter(F.col("line_count") > 0), "date")
    )


def compute_demand_upserts(
    loaded_units: DataFrame,
    products: DataFrame,
    load_id: int,
    stored_weeks: WeekRange,
    load_weeks: WeekRange,
) -> DataFrame:
    """Return the demand rows to insert or update for a load.

    A sale affects its own week and the features of the next eight. Weeks outside the stored range are inserted for
    every product. If earlier weeks are backfilled, the first eight stored weeks gain history and are also updated.

    Args:
        loaded_units: Output of :func:`compute_load_deltas` for this load and all previous loads.
        stored_weeks: The week range in the table before this load.
        load_weeks: The week range from the first to the last sale in this load.
    """
    weeks = stored_weeks.union(load_weeks)
    has_earlier_weeks = weeks.first < stored_weeks.first
    stable_weeks = (
        stored_weeks.drop_first(HISTORY_WEEKS) if has_earlier_weeks else stored_weeks
    )
    first_changed_index = (
        min(weeks.position(load_weeks.first), stored_weeks.count)
        if load_weeks.count
        else weeks.count
    )
    input_weeks = weeks.drop_first(max(first_changed_index - HISTORY_WEEKS, 0))

    week = F.col("date")
    weekly_units = (
        loaded_units.filter(input_weeks.contains(week))
        .groupBy("sku_id", week)
        .agg(F.sum("quantity").alias("quantity"), F.max("load").alias("load"))
    )
    changed_week = F.when(F.col("load") == load_id, week)
    revisions = (
        weekly_units.filter(F.col("load") > 0)
        .groupBy("sku_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(week, "load"))).alias("loads"),
            F.min(changed_week).alias("altered_from"),
            F.date_add(F.max(changed_week), HISTORY_WEEKS * 7).alias("altered_to"),
        )
    )
    row_count = products.count() * input_weeks.count
    cores = products.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / MOST_ROWS_PER_TASK),
        min(row_count // FEWEST_ROWS_PER_TASK, cores),
        1,
    )
    history = build_demand_history(
        weekly_units,
        products.select("sku_id").join(revisions, "sku_id", "left"),
        input_weeks,
        num_partitions,
    )
    features = build_weekly_features(history, weeks.drop_first(first_changed_index))
    upserts = features.filter(
        ~stable_weeks.contains(week)
        | week.between(F.col("altered_from"), F.col("altered_to"))
    )
    last_load = or_zero(F.try_element_at("loads", week)).alias("last_load")
    return upserts.select("sku_id", week, "quantity", *HISTORY_FEATURES, last_load)
