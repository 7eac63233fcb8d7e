"""Data quality checks for missing, duplicate, late-arriving and inconsistent records in the raw extracts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shelfcast.functions.calendar import (
    DayRange,
    date_literal,
    month_label,
    month_start,
    week_ending,
)
from shelfcast.functions.values import (
    combined_line_totals,
    floor_at_zero,
    line_totals,
    named,
    or_unknown,
    or_zero,
    ratio,
    record,
    total,
)
from shelfcast.operators.cleaning import plan_sales_partitioning
from shelfcast.operators.joins import union_all, fill_missing_groups
from shelfcast.operators.ranking import running_totals

# Reconciliation buckets for raw sales lines, in order of precedence.
DEMAND_BUCKETS = ("repeat", "no_date", "no_sku", "unknown_sku", "in_demand_table")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row, null and distinct counts and the count of its most frequent value.

    Numeric columns also get ``negative_count``; string columns get ``padded_count`` and ``text_length``.
    Each column is scanned and aggregated separately to avoid exploding a wide table to one row per cell.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    value, count = F.col("value"), F.col("count")

    def count_values(name: str) -> DataFrame:
        text = value if name in string_cols else F.lit("")
        return (
            df.groupBy(named(name).alias("value"))
            .count()
            .select(
                F.lit(name).alias("column_name"),
                count,
                value.isNotNull().alias("present"),
                (value < 0 if name in numeric_cols else F.lit(False)).alias("negative"),
                (text.startswith(" ") | text.endswith(" ")).alias("padded"),
                F.length(text).alias("length"),
            )
        )

    def count_when(condition: Column) -> Column:
        return F.when(condition, count)

    is_present = F.col("present")
    profile = (
        union_all([count_values(name) for name in df.columns])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count_when(~is_present)).alias("null_count"),
            F.count_if(is_present).alias("distinct_count"),
            F.max(count_when(is_present)).alias("top_count"),
            F.sum(count_when(F.col("negative"))).alias("negative_count"),
            F.sum(count_when(F.col("padded"))).alias("padded_count"),
            F.sum(count * F.col("length")).alias("text_length"),
        )
    )
    full_profile = fill_missing_groups(
        profile, F.array(*[record(column_name=name) for name in df.columns])
    )
    cols_by_metric = {
        "negative_count": numeric_cols,
        "padded_count": string_cols,
        "text_length": string_cols,
    }
    return full_profile.withColumns(
        {
            metric: F.when(F.col("column_name").isin(names), F.col(metric))
            for metric, names in cols_by_metric.items()
        }
    )


def orphan_keys(df: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-null keys missing from master data. ``masters`` maps key columns to one-column tables of valid keys."""

    def find_orphans(column: str, master_keys: DataFrame) -> DataFrame:
        keys = df.select(F.col(column).alias("key_value")).filter(
            F.col("key_value").isNotNull()
        )
        key_counts = keys.groupBy("key_value").agg(F.count("*").alias("row_count"))
        unmatched = key_counts.join(
            master_keys.toDF("key_value"), "key_value", "left_anti"
        )
        return unmatched.select(
            F.lit(column).alias("key_column"), "key_value", "row_count"
        )

    return union_all(
        [find_orphans(column, master_keys) for column, master_keys in masters.items()]
    )


def sku_id_repairs(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Find unknown SKU IDs that match exactly one master ID after trimming spaces and normalizing case."""
    normalized_id = F.upper(F.trim("sku_id")).alias("spelling")
    lookup = products.groupBy(normalized_id).agg(
        F.min("sku_id").alias("master_sku_id"), F.count("*").alias("matches")
    )
    candidates = (
        sales.groupBy("sku_id")
        .agg(*line_totals())
        .select(normalized_id, "*")
        .join(lookup, "spelling")
    )
    repairs = candidates.filter(
        (F.col("matches") == 1) & (F.col("sku_id") != F.col("master_sku_id"))
    )
    return repairs.select("sku_id", "master_sku_id", "line_count", "units", "revenue")


def posting_completeness(sales: DataFrame) -> DataFrame:
    """Return line totals and the cumulative share of dated lines by posting delay in weeks.

    The share at 0 weeks indicates how complete the latest week's data is for a forecast made at the end of that week.
    """
    weeks_late = (
        F.datediff(week_ending(F.col("posted_at")), week_ending(F.col("sold_at"))) / 7
    )
    dated_sales = sales.filter(
        F.col("sold_at").isNotNull() & F.col("posted_at").isNotNull()
    )
    per_delay = dated_sales.groupBy(
        floor_at_zero(weeks_late).cast("int").alias("weeks_late")
    ).agg(*line_totals())
    cumulative = running_totals(per_delay, ["weeks_late"], F.col("line_count"))
    return cumulative.select(
        *per_delay.columns, ratio("running_total", "group_total").alias("known_share")
    )


def master_data_faults(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per product and failed master data or inventory check, with the number of affected records."""
    stock = F.col("stock_on_hand")
    price = F.col("unit_price")
    cost = F.col("cost_price")
    stock_checks = {
        "missing_stock": F.count_if(stock.isNull()),
        "negative_stock": F.count_if(stock < 0),
        "safety_above_reorder": F.count_if(
            F.col("safety_stock") > F.col("reorder_point")
        ),
        "repeated_store": F.when(F.count("store_id") > 1, F.count("store_id")),
    }
    stock_fault_counts = (
        inventory.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id", "store_id")
        .agg(*[count.alias(fault) for fault, count in stock_checks.items()])
        .groupBy("sku_id")
        .agg(
            F.lit(True).alias("stocked"),
            *[F.sum(fault).alias(fault) for fault in stock_checks],
        )
    )
    product_checks = {
        "missing_category": F.col("category").isNull(),
        "missing_price": (or_zero(price) <= 0) | (or_zero(cost) <= 0),
        "cost_above_price": cost > price,
        "not_stocked": F.col("stocked").isNull(),
    }
    check_results = [
        *[
            record(fault=name, row_count=(F.col("listed") & cond).cast("long"))
            for name, cond in product_checks.items()
        ],
        *[record(fault=name, row_count=F.col(name)) for name in stock_checks],
    ]
    joined = products.withColumn("listed", F.lit(True)).join(
        stock_fault_counts, "sku_id", "full"
    )
    return joined.select("sku_id", F.inline(F.array(*check_results))).filter(
        F.col("row_count") > 0
    )


def demand_reconciliation(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Total the lines, units and revenue per reconciliation bucket. The five buckets sum to the raw extract."""

    def sum_weighted(name: str, weight: Column) -> Column:
        return record(
            line_count=F.sum(weight),
            units=F.sum(weight * F.col("quantity")),
            revenue=F.sum(weight * F.col("total_value")),
        ).alias(name)

    duplicate_count = F.when(F.col("copies") > 1, F.col("copies") - 1)
    per_sku = (
        _deduplicate_with_counts(raw_sales)
        .groupBy("sku_id", F.col("sold_at").isNull().alias("undated"))
        .agg(
            sum_weighted("firsts", F.lit(1).cast("long")),
            sum_weighted("repeats", duplicate_count),
        )
        .join(products.select("sku_id", F.lit(True).alias("listed")), "sku_id", "left")
    )
    duplicate, no_date, no_sku, unknown_sku, in_demand_table = DEMAND_BUCKETS
    line_bucket = (
        F.when(F.col("undated"), no_date)
        .when(F.col("sku_id").isNull(), no_sku)
        .when(F.col("listed").isNull(), unknown_sku)
        .otherwise(in_demand_table)
    )
    entries = F.array(
        record(bucket=line_bucket, sums=F.col("firsts")),
        record(bucket=duplicate, sums=F.col("repeats")),
    )
    totals = (
        per_sku.select(F.inline(entries))
        .select("bucket", "sums.*")
        .groupBy("bucket")
        .agg(*combined_line_totals())
    )
    return fill_missing_groups(
        totals, F.array(*[record(bucket=bucket) for bucket in DEMAND_BUCKETS])
    )


def line_value_mismatches(sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return lines whose revenue differs from quantity times discounted price by more than ``tolerance``."""
    expected = (
        F.col("quantity") * F.col("unit_price") * (1 - or_zero("discount_pct") / 100)
    )
    differences = sales.select(
        *(
            "sold_at",
            "receipt_id",
            "store_id",
            "sku_id",
            "quantity",
            "unit_price",
            "discount_pct",
            "total_value",
        ),
        expected.alias("expected_value"),
        (F.col("total_value").cast("double") - expected).alias("difference"),
    )
    return differences.filter(F.abs("difference") > tolerance)


def store_feed_quality(raw_sales: DataFrame) -> DataFrame:
    """Report duplicate, undated and late lines and the exact median and maximum delay per store and posting month.

    The median is computed from a running count over distinct delays, so no task holds all delays of a large store.
    """
    sold_at = F.col("sold_at")
    posted_at = F.col("posted_at")
    delay = F.col("delay")
    is_late = week_ending(posted_at) > week_ending(sold_at)
    group_keys = ("store_id", "posted_month")
    metrics = {
        "raw_rows": F.sum("copies"),
        "repeat_rows": F.sum(F.col("copies") - 1),
        "undated_rows": F.count_if(sold_at.isNull()),
        "late_rows": F.count_if(is_late),
        "late_units": total(F.when(is_late, F.col("quantity"))),
    }
    per_delay = (
        _deduplicate_with_counts(raw_sales)
        .groupBy(
            or_unknown("store_id").alias("store_id"),
            month_start(posted_at).alias("posted_month"),
            (posted_at - sold_at).cast("decimal(18,6)").alias("delay"),
        )
        .agg(
            F.count(sold_at).alias("dated_rows"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )

    def get_delay_at_rank(rank: Column) -> Column:
        running_count = F.col("running_total")
        return F.max(
            F.when(
                rank.between(running_count - F.col("dated_rows") + 1, running_count),
                delay,
            )
        )

    n_dated = F.col("group_total")
    median = (
        get_delay_at_rank(F.ceil(n_dated / 2))
        + get_delay_at_rank(F.floor(n_dated / 2) + 1)
    ).cast("double") / 2
    return (
        running_totals(per_delay, [delay], F.col("dated_rows"), by=group_keys)
        .groupBy(*group_keys)
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            median.alias("median_delay_seconds"),
            F.max(delay).cast("double").alias("max_delay_seconds"),
        )
        .withColumn("posted_month", month_label(F.col("posted_month")))
    )


def store_sales_gaps(
    raw_sales: DataFrame, stores: DataFrame, period: DayRange
) -> DataFrame:
    """Find ranges of consecutive days in ``period`` on which an open store reported no sales.

    Gaps are detected between consecutive trading days. Sentinel dates on the day before a store is first expected
    to report and the day after the period capture leading and trailing gaps.
    """
    day = F.col("day")
    open_stores = stores.select(
        "store_id",
        F.greatest("opening_date", date_literal(period.first)).alias("opens"),
    )
    open_stores = open_stores.filter(F.col("opens") <= date_literal(period.last))
    trading_days = raw_sales.select(
        "store_id", F.col("sold_at").cast("date").alias("day")
    ).distinct()
    sentinel_days = F.array(
        F.date_sub("opens", 1), F.date_add(date_literal(period.last), 1)
    )
    days = (
        trading_days.join(open_stores, "store_id")
        .filter(day >= F.col("opens"))
        .select("store_id", day)
        .union(open_stores.select("store_id", F.explode(sentinel_days)))
    )
    next_day = F.lead(day).over(Window.partitionBy("store_id").orderBy(day))
    gaps = days.select(
        "store_id",
        F.date_add(day, 1).alias("gap_start"),
        F.date_sub(next_day, 1).alias("gap_end"),
        (F.datediff(next_day, day) - 1).alias("gap_days"),
    )
    return gaps.filter(F.col("gap_days") > 0)


def _deduplicate_with_counts(raw_sales: DataFrame) -> DataFrame:
    columns = [named(name) for name in raw_sales.columns]
    row_count = F.count("*").alias("copies")
    return plan_sales_partitioning(raw_sales).grouped(
        raw_sales, lambda df: df.groupBy(columns).agg(row_count)
    )
