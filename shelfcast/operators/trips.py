"""Sessionization of each customer's sales lines into shopping trips.

Spark's built-in ``session_window`` sorts all of a customer's lines in one task. This module first buckets time into
slots as long as the session gap. All lines in a slot belong to one trip and are pre-aggregated within each task. Only
the slots, whose number is bounded by the date range, are then sorted per customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.values import combined_line_totals, line_totals

TRIP_GAP_MINUTES = 30


def shopping_trips(sales: DataFrame, gap_minutes: int = TRIP_GAP_MINUTES) -> DataFrame:
    """Return one row per customer and trip, numbered from 1. A gap of at least ``gap_minutes`` starts a new trip.

    Lines with a null customer or timestamp are dropped. ``several_receipts`` and ``several_stores`` ignore null
    ids, and ``days_since_previous`` counts calendar days since the end of the customer's previous trip.
    """
    if gap_minutes < 1:
        raise InputError(f"A pause must last at least a minute, not {gap_minutes}.")
    sold_at = F.col("sold_at")
    epoch_minute = (
        F.unix_date(sold_at.cast("date")).cast("long") * 24 + F.hour(sold_at)
    ) * 60 + F.minute(sold_at)
    bound_fns = (("low", F.min), ("high", F.max))
    agg_specs = [
        (f"{prefix}_{name}", agg_fn, name)
        for name in ("sold_at", "receipt_id", "store_id")
        for prefix, agg_fn in bound_fns
    ]
    slots = (
        sales.dropna(subset=["customer_id", "sold_at"])
        .groupBy("customer_id", F.floor(epoch_minute / gap_minutes).alias("slot"))
        .agg(
            *[agg_fn(source).alias(name) for name, agg_fn, source in agg_specs],
            *line_totals(),
        )
    )
    slot_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_trip = F.col("low_sold_at") < F.col("previous") + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    trips = (
        slots.withColumn("previous", F.lag("high_sold_at").over(slot_window))
        .withColumn(
            "trip_no",
            F.count_if(~is_same_trip.eqNullSafe(True)).over(slot_window).cast("int"),
        )
        .groupBy("customer_id", "trip_no")
        .agg(
            *[agg_fn(name).alias(name) for name, agg_fn, _ in agg_specs],
            *combined_line_totals(),
            F.min_by("previous", "slot").alias("previous"),
        )
    )
    return trips.select(
        "customer_id",
        "trip_no",
        F.col("low_sold_at").alias("started_at"),
        F.col("high_sold_at").alias("ended_at"),
        *("line_count", "units", "revenue"),
        (~F.col("low_receipt_id").eqNullSafe(F.col("high_receipt_id"))).alias(
            "several_receipts"
        ),
        (~F.col("low_store_id").eqNullSafe(F.col("high_store_id"))).alias(
            "several_stores"
        ),
        F.datediff(
            F.col("low_sold_at").cast("date"), F.col("previous").cast("date")
        ).alias("days_since_previous"),
    )
