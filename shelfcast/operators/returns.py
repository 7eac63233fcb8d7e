"""As-of join of each return to the same customer's latest purchase of that SKU within the preceding 90 days.

Instead of range-joining returns to every candidate purchase, both are unioned into one timeline bucketed by hour. A
skewed key, such as a placeholder customer, therefore causes no row explosion and is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_ending
from shelfcast.functions.values import money_total, or_unknown, ratio
from shelfcast.operators.joins import join_dimension
from shelfcast.sources.schemas import LONG, TEXT, TIME, build_schema
from shelfcast.sources.scratch import measured

RETURN_WINDOW_DAYS = 90

MATCHED = "matched"
UNMATCHED = "unmatched"
UNTRACEABLE = "untraceable"

CUSTOMER_SKU_KEYS = ("customer_id", "sku_id")
PURCHASES_SCHEMA = build_schema(
    customer_id=TEXT, sku_id=TEXT, sold_at=TIME, receipt_id=LONG
)


def select_returns(sales: DataFrame) -> DataFrame:
    """Select the line items with a negative quantity."""
    return sales.filter(F.col("quantity") < 0)


def select_purchases(sales: DataFrame) -> DataFrame:
    """Select the customer, SKU, timestamp and receipt of each purchase that a return could be matched to."""
    return sales.filter((F.col("quantity") > 0) & _is_traceable()).select(
        PURCHASES_SCHEMA.names
    )


def semi_join_on_customer_sku(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keep the rows of ``left`` whose customer and SKU match a traceable row in ``right``."""
    join_key = F.struct(*CUSTOMER_SKU_KEYS).alias("_buyer")
    right_keys = measured(right.filter(_is_traceable()).select(join_key).distinct())
    return join_dimension(
        left.select("*", join_key), right_keys, "_buyer", how="inner"
    ).drop("_buyer")


def match_returns(returns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``purchased_at`` and ``purchase_receipt_id`` to each return, or nulls if no purchase is in the return window.

    A purchase with the same timestamp as the return is eligible. Ties are broken by highest receipt ID, with nulls
    last. One purchase can match any number of returns.
    """
    sold_at = F.col("sold_at")
    purchase = F.col("purchase")
    hour = (F.unix_date(sold_at.cast("date")) * 24 + F.hour(sold_at)).alias("hour")
    return_events = returns.filter(_is_traceable()).select(
        *CUSTOMER_SKU_KEYS, hour, sold_at, F.struct(*returns.columns).alias("line")
    )
    purchase_events = semi_join_on_customer_sku(purchases, returns).select(
        *CUSTOMER_SKU_KEYS, hour, sold_at, _purchase_struct()
    )
    timeline = measured(
        return_events.unionByName(purchase_events, allowMissingColumns=True)
    )

    prior_hours_window = (
        Window.partitionBy(*CUSTOMER_SKU_KEYS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_purchases = (
        timeline.groupBy(*CUSTOMER_SKU_KEYS, "hour")
        .agg(F.max(purchase).alias("purchase"))
        .select(
            *CUSTOMER_SKU_KEYS,
            "hour",
            F.max(purchase).over(prior_hours_window).alias("carried"),
        )
    )
    latest_in_hour = F.max(purchase).over(
        Window.partitionBy(*CUSTOMER_SKU_KEYS, "hour").orderBy(sold_at)
    )
    latest_purchase = F.coalesce("in_hour", "carried")
    match = F.when(
        latest_purchase["sold_at"]
        >= sold_at - F.make_dt_interval(F.lit(RETURN_WINDOW_DAYS)),
        latest_purchase,
    )
    traceable_returns = (
        timeline.withColumn("in_hour", latest_in_hour)
        .filter(F.col("line").isNotNull())
        .join(prior_purchases, [*CUSTOMER_SKU_KEYS, "hour"])
        .select(
            "line.*",
            match["sold_at"].alias("purchased_at"),
            match["receipt_id"].alias("purchase_receipt_id"),
        )
    )
    return traceable_returns.unionByName(
        returns.filter(~_is_traceable()), allowMissingColumns=True
    )


def build_return_report(matched_returns: DataFrame) -> DataFrame:
    """Report each row of :func:`match_returns` with its ``status``: ``matched``, ``unmatched`` or ``untraceable``."""
    return matched_returns.select(
        "receipt_id",
        *CUSTOMER_SKU_KEYS,
        F.col("sold_at").alias("returned_at"),
        F.abs("quantity").alias("returned_units"),
        _return_status().alias("status"),
        "purchase_receipt_id",
        "purchased_at",
    )


def summarize_returns_by_store(matched_returns: DataFrame) -> DataFrame:
    """Aggregate return counts by status, unmatched refunds and mean days to return for each store.

    ``unmatched_share`` is a fraction of the traceable returns. Returns without a store are grouped under ``Unknown``.
    """
    status = _return_status()
    days_to_return = F.datediff(
        F.col("sold_at").cast("date"), F.col("purchased_at").cast("date")
    )
    return (
        matched_returns.groupBy(or_unknown("store_id").alias("store_id"))
        .agg(
            *[
                F.count_if(status == name).alias(name)
                for name in (MATCHED, UNMATCHED, UNTRACEABLE)
            ],
            money_total(F.when(status == UNMATCHED, -F.col("total_value"))).alias(
                "unmatched_refunds"
            ),
            F.avg(days_to_return).alias("mean_days_to_return"),
        )
        .withColumn(
            "unmatched_share", ratio(UNMATCHED, F.col(MATCHED) + F.col(UNMATCHED))
        )
    )


def last_purchases_in_reach(sales: DataFrame) -> DataFrame:
    """Get the last purchase per customer, SKU and day, covering at least the lookback window of every return.

    In a streaming query, the state store acts as an index with one entry per customer, SKU and week. A purchase
    updates one entry, and a return looks up the 13 or 14 entries that its window spans.
    """
    sold_at = F.col("sold_at")
    is_return = F.col("quantity") < 0
    window_start = F.date_sub(
        sold_at.cast("date"), F.when(is_return, RETURN_WINDOW_DAYS).otherwise(0)
    )
    weeks = F.explode(
        F.sequence(
            week_ending(window_start), week_ending(sold_at), F.expr("interval 7 days")
        )
    )
    latest_by_weekday = [
        F.max(
            F.when(
                ~is_return & (F.weekday(sold_at.cast("date")) == day),
                _purchase_struct(),
            )
        )
        for day in range(7)
    ]
    return (
        sales.filter((F.col("quantity") != 0) & _is_traceable())
        .withColumn("week", weeks)
        .groupBy(*CUSTOMER_SKU_KEYS, "week")
        .agg(
            F.array(*latest_by_weekday).alias("days"),
            F.bool_or(is_return).alias("asked_for"),
        )
        .filter("asked_for")
        .select(*CUSTOMER_SKU_KEYS, F.inline(F.array_compact("days")))
    )


def find_same_day_repurchase_returns(
    returns: DataFrame, last_purchases: DataFrame
) -> DataFrame:
    """Find returns that precede the day's last purchase, which may mask an earlier purchase on the same day."""
    day = F.col("sold_at").cast("date").alias("day")
    last_purchase_times = last_purchases.select(
        *CUSTOMER_SKU_KEYS, day, F.col("sold_at").alias("last")
    )
    return (
        returns.select("*", day)
        .join(last_purchase_times, [*CUSTOMER_SKU_KEYS, "day"])
        .filter("last > sold_at")
        .select(returns.columns)
    )


def _is_traceable() -> Column:
    return (
        F.col("sold_at").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("sku_id").isNotNull()
    )


def _return_status() -> Column:
    return (
        F.when(~_is_traceable(), UNTRACEABLE)
        .when(F.col("purchased_at").isNull(), UNMATCHED)
        .otherwise(MATCHED)
    )


def _purchase_struct() -> Column:
    return F.struct("sold_at", "receipt_id").alias("purchase")
