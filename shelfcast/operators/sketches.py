"""Approximate aggregations using bounded-size sketches that Spark builds per task and then merges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import ALL
from shelfcast.functions.calendar import month_label, month_start
from shelfcast.functions.values import or_unknown

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
REACH_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000

# Tracking and reporting this many items keeps the error in a SKU's units below 0.05% of the monthly total.
TRACKED_SELLERS = 12_000
REPORTED_SELLERS = 4_000
HEAVY_HITTER_SHARE = 0.0015


def customer_sketches(sales_with_category: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of distinct customers per category and month."""
    valid_sales = sales_with_category.filter(
        F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), REACH_PRECISION).alias(
        "sketch"
    )
    grouped = valid_sales.groupBy(
        or_unknown("category").alias("category"),
        month_start(F.col("sold_at")).alias("month"),
    )
    return grouped.agg(sketch).withColumn("month", month_label(F.col("month")))


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per category and month, including subtotals and the grand total."""
    totals = sketches.cube("category", "month").agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
    return totals.fillna(ALL).select("total_level", "category", "month", "customers")


def estimate_demand_quantiles(
    sales_with_category: DataFrame, weekly_with_category: DataFrame
) -> DataFrame:
    """Estimate per-category quantiles of line item value and of weekly SKU units in weeks with positive demand."""

    def select_measure(df: DataFrame, measure: str, value: Column) -> DataFrame:
        return df.select(or_unknown("category"), F.lit(measure), value.cast("double"))

    # Set undated units to null instead of filtering them out, so both measures share one scan of the sales.
    demand = F.when(
        F.col("date").isNotNull() & (F.col("quantity") > 0), F.col("quantity")
    )
    summaries = (
        select_measure(sales_with_category, "line_value", F.col("total_value"))
        .union(select_measure(weekly_with_category, "weekly_units", demand))
        .toDF("category", "measure", "value")
        .groupBy("category", "measure")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx(
                "value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return summaries.filter(F.col("value_count") > 0).select(
        "category",
        "measure",
        "value_count",
        *[F.get("quantiles", i).alias(name) for i, name in enumerate(QUANTILES)],
    )


def find_heavy_hitter_skus(raw_sales: DataFrame) -> DataFrame:
    """Return estimated monthly units for every SKU with at least 0.2% of the month's units and none below 0.1%.

    Spark's frequent-items sketch counts rows and does not support weights. Each quantity is therefore decomposed into
    bits, with one sketch per bit position, and the counts are summed using the bit weights. Errors combine the same
    way, so the error bound relative to total units equals that of a single sketch relative to its row count.
    """
    quantity = F.col("quantity")
    bit_position = F.col("digit")
    valid_sales = raw_sales.filter(
        F.col("sold_at").isNotNull() & F.col("sku_id").isNotNull() & (quantity > 0)
    )
    sales_by_bit = valid_sales.withColumn(
        "digit",
        F.explode(F.sequence(F.lit(0), F.floor(F.log2(quantity) + 0.5).cast("int"))),
    )
    top_skus = F.call_function(
        "approx_top_k", F.col("sku_id"), F.lit(REPORTED_SELLERS), F.lit(TRACKED_SELLERS)
    )
    bit_weight = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    estimates = (
        sales_by_bit.filter(F.getbit(quantity, bit_position) == 1)
        .groupBy(month_start(F.col("sold_at")).alias("month"), bit_position)
        .agg(F.count("*").alias("lines"), top_skus.alias("leaders"))
        .withColumn(
            "month_units",
            F.sum(F.col("lines") * bit_weight).over(Window.partitionBy("month")),
        )
        .select("month", "month_units", bit_position, F.inline("leaders"))
        .groupBy("month", F.col("item").alias("sku_id"), "month_units")
        .agg(F.sum(F.col("count") * bit_weight).alias("estimated_units"))
    )
    heavy_hitters = estimates.filter(
        F.col("estimated_units") >= F.col("month_units") * HEAVY_HITTER_SHARE
    )
    return heavy_hitters.withColumn("month", month_label(F.col("month")))
