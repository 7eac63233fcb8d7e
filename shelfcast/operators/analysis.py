"""Revenue and demand by product, category, channel, store and customer segment.

Where the measures allow it, sales are pre-aggregated by product before joining the product dimension, so that
best sellers do not skew the join.
"""

from collections import Counter
from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import ALL
from shelfcast.functions.calendar import DayRange, month_label, month_start
from shelfcast.functions.values import (
    MONEY,
    combined_line_totals,
    floor_at_zero,
    line_totals,
    money_total,
    has_promotion,
    or_unknown,
    or_zero,
    ratio,
    record,
    total,
)
from shelfcast.operators.grouping import PartitionPlan
from shelfcast.operators.ranking import running_totals

ANONYMOUS = "Anonymous"
UNKNOWN_CHANNEL = "unknown"
CUBE_DIMENSIONS = ("month", "category", "channel")

# A product is in a class if higher-ranked products account for less than this percentage of revenue.
ABC_LIMITS = {"A": 80, "B": 95}


def category_channel_cube(
    sales_with_category: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate lines, distinct receipts, units and revenue by month, category and channel, with all subtotals.

    A distinct count in a cube would expand every line eight times. Instead, one cell per receipt is flagged for
    each subtotal it belongs to. The flags are additive, so only the aggregated cells are cubed.
    Flagging takes three sorts, so large inputs are repartitioned by receipt into ``num_partitions`` partitions.
    """
    channel = F.coalesce(
        F.nullif(F.lower(F.trim("channel")), F.lit("")), F.lit(UNKNOWN_CHANNEL)
    )
    receipt_cells_df = sales_with_category.groupBy(
        "receipt_id",
        month_start(F.col("sold_at")).alias("month"),
        or_unknown("category").alias("category"),
        channel.alias("channel"),
    ).agg(*line_totals())
    # The numbering matches Spark's grouping_id() for the cube.
    receipt_flags = {
        f"receipts_{grouping_id}": _is_first_receipt_cell(
            set(compress(CUBE_DIMENSIONS, dimension_mask))
        )
        for grouping_id, dimension_mask in enumerate(
            product((True, False), repeat=len(CUBE_DIMENSIONS))
        )
    }
    cube_df = (
        PartitionPlan(["receipt_id"], num_partitions)
        .placed(receipt_cells_df)
        .withColumns(receipt_flags)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *combined_line_totals(),
            *[F.count_if(name).alias(name) for name in receipt_flags],
        )
        .withColumn("month", or_unknown(month_label(F.col("month"))))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.get(
                F.array(*map(F.sum, receipt_flags)), F.grouping_id().cast("int")
            ).alias("receipts"),
            *combined_line_totals(),
        )
    )
    return cube_df.fillna(ALL).select(
        "total_level", *CUBE_DIMENSIONS, "line_count", "receipts", "units", "revenue"
    )


def product_margin_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up units, returns, revenue and cost by category, subcategory and product, with a grand total.

    Cost and cost ratio cover only the lines that have a quantity, a value and a cost price.
    """
    quantity = F.col("quantity")
    value = F.col("total_value")
    sku_totals_df = sales.groupBy("sku_id").agg(
        F.sum(quantity).alias("units"),
        F.sum(floor_at_zero(-quantity)).alias("returned_units"),
        F.sum(value).alias("revenue"),
        F.sum(F.when(quantity.isNotNull(), value)).alias("counted_revenue"),
        F.sum(F.when(value.isNotNull(), quantity)).alias("valued_units"),
    )
    levels = ("category", "subcategory", "sku_id")
    enriched_df = sku_totals_df.join(products, "sku_id").withColumns(
        {name: or_unknown(name) for name in levels}
    )
    rollup_df = enriched_df.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        total("units").alias("units"),
        total("returned_units").alias("returned_units"),
        money_total("revenue").alias("revenue"),
        money_total(
            F.when(F.col("cost_price").isNotNull(), F.col("counted_revenue"))
        ).alias("costed_revenue"),
        total(F.col("valued_units") * F.col("cost_price")).alias("cost"),
    )
    return rollup_df.fillna(ALL, levels).select(
        *(
            "depth",
            *levels,
            "units",
            "returned_units",
            "revenue",
            "costed_revenue",
            "cost",
        ),
        ratio("cost", "costed_revenue").alias("cost_ratio"),
    )


def store_performance(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute sales metrics and basket value for every store in ``stores``, ranked by revenue within store type."""
    store_metrics_df = sales.groupBy("store_id").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.col("sold_at").cast("date")).alias("trading_days"),
        total("quantity").alias("units"),
        money_total("total_value").alias("revenue"),
    )
    store_dim_df = stores.select(
        "store_id", "city", or_unknown("store_type").alias("store_type")
    )
    rank_window = Window.partitionBy("store_type").orderBy(F.desc("revenue"))
    return (
        store_dim_df.join(store_metrics_df, "store_id", "left")
        .fillna(0)
        .withColumns(
            {
                "revenue_per_receipt": ratio("revenue", "receipts"),
                "rank_in_type": F.rank().over(rank_window),
            }
        )
    )


def customer_segment_sales(sales_with_segment: DataFrame) -> DataFrame:
    """Aggregate customers, repeat customers, receipts, revenue and promotional revenue by year and segment."""
    customer_id = F.col("customer_id")
    sale_date = F.col("sold_at").cast("date")
    value = F.col("total_value")
    segmented_df = sales_with_segment.filter(F.col("sold_at").isNotNull()).withColumns(
        {
            "year": F.year(sale_date),
            "segment": F.when(customer_id.isNull(), ANONYMOUS).otherwise(
                or_unknown("segment")
            ),
        }
    )
    keys = ("year", "segment")
    subtotals = segmented_df.groupingSets(
        [[*keys, "customer_id"], [*keys, "receipt_id"]],
        *keys,
        "customer_id",
        "receipt_id",
    )
    subtotals = subtotals.agg(
        (F.grouping("customer_id") == 0).alias("per_customer"),
        (F.min(sale_date) < F.max(sale_date)).alias("came_back"),
        F.sum(value).alias("revenue"),
        F.sum(F.when(has_promotion(F.col("promo_id")), value)).alias("promo_revenue"),
    )
    return subtotals.groupBy(*keys).agg(
        F.count(customer_id).alias("customers"),
        F.count(F.when(F.col("came_back"), customer_id)).alias("repeat_customers"),
        F.count("receipt_id").alias("receipts"),
        *[
            money_total(F.when(F.col("per_customer"), F.col(name))).alias(name)
            for name in ("revenue", "promo_revenue")
        ],
    )


def category_growth(
    sales: DataFrame, products: DataFrame, period: DayRange
) -> DataFrame:
    """Compute category revenue for every month of ``period``, with year-to-date totals and growth rates."""
    grouped_sales = _filter_dated_sales(sales).groupBy(
        "sku_id", month_start(F.col("sold_at")).alias("month")
    )
    monthly_df = (
        _with_category(
            grouped_sales.agg(F.sum("total_value").alias("revenue")), products
        )
        .groupBy("category", "month")
        .agg(money_total("revenue").alias("revenue"))
        .groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "revenues"
            )
        )
        .withColumn("month", F.explode(period.month_starts()))
    )

    def get_revenue(months_back: int = 0) -> Column:
        return or_zero(
            F.try_element_at("revenues", F.add_months("month", -months_back))
        )

    def compute_growth_pct(months_back: int) -> Column:
        prior_revenue = get_revenue(months_back)
        return F.when(
            prior_revenue > 0,
            ratio((get_revenue() - prior_revenue) * 100, prior_revenue),
        )

    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")
    return monthly_df.select(
        "category",
        "month",
        get_revenue().cast(MONEY).alias("revenue"),
        F.sum(get_revenue()).over(ytd_window).cast(MONEY).alias("year_to_date"),
        compute_growth_pct(1).alias("month_growth_pct"),
        compute_growth_pct(12).alias("year_growth_pct"),
    ).withColumn("month", month_label(F.col("month")))


def category_seasonality(
    sales: DataFrame, products: DataFrame, period: DayRange
) -> DataFrame:
    """Compute each category's seasonal index by weekday and calendar month, relative to its average daily demand."""
    sale_date = F.col("sold_at").cast("date")
    grouped_sales = _filter_dated_sales(sales).groupBy(
        "sku_id",
        (F.weekday(sale_date) + 1).alias("weekday"),
        F.month(sale_date).alias("month"),
    )
    days_by_weekday = Counter(day.isoweekday() for day in period)
    days_by_month = Counter(day.month for day in period)
    slots = [
        record(
            slot_kind=kind,
            slot=slot,
            day_count=day_counts[slot],
            units=total(F.when(F.col(kind) == slot, F.col("sold"))),
        )
        for kind, day_counts, last_slot in (
            ("weekday", days_by_weekday, 7),
            ("month", days_by_month, 12),
        )
        for slot in range(1, last_slot + 1)
    ]
    slot_totals_df = (
        _with_category(grouped_sales.agg(F.sum("quantity").alias("sold")), products)
        .groupBy("category")
        .agg(
            F.array(*slots).alias("slots"),
            ratio(total("sold"), F.lit(period.count)).alias("daily_units"),
        )
        .select("category", "daily_units", F.inline("slots"))
        .filter(F.col("day_count") > 0)
    )
    seasonal_index = F.when(
        F.col("daily_units") > 0, ratio(ratio("units", "day_count"), "daily_units")
    )
    return slot_totals_df.withColumn("seasonal_index", seasonal_index).drop(
        "daily_units"
    )


def abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the share of positive revenue from higher-ranked products."""
    sku_totals_df = sales.groupBy("sku_id").agg(
        money_total("total_value").alias("revenue")
    )
    revenue_df = (
        products.select("sku_id").join(sku_totals_df, "sku_id", "left").fillna(0)
    )
    revenue = F.col("revenue")
    abc_class = F.when(revenue <= 0, "C")
    for name, limit in ABC_LIMITS.items():
        abc_class = abc_class.when(
            (F.col("running_total") - revenue) * 100 < F.col("group_total") * limit,
            name,
        )
    return running_totals(
        revenue_df, [-revenue, "sku_id"], floor_at_zero(revenue)
    ).select(
        "sku_id",
        "revenue",
        F.col("position").alias("revenue_rank"),
        ratio("running_total", "group_total").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def _is_first_receipt_cell(grouping_set: set[str]) -> Column:
    """Flag one cell per receipt for each distinct combination of values in the ``grouping_set`` columns.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts cover all eight grouping sets.
    """
    rotations = [
        CUBE_DIMENSIONS[start:] + CUBE_DIMENSIONS[:start]
        for start in range(len(CUBE_DIMENSIONS))
    ]
    sort_cols = next(
        rotation
        for rotation in rotations
        if set(rotation[: len(grouping_set)]) == grouping_set
    )
    receipt_window = Window.partitionBy("receipt_id").orderBy(*sort_cols)
    is_first = F.row_number().over(receipt_window) == 1
    for name in sort_cols[: len(grouping_set)]:
        is_first |= ~F.col(name).eqNullSafe(F.lag(name).over(receipt_window))
    return is_first & F.col("receipt_id").isNotNull()


def _filter_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("sold_at").isNotNull())


def _with_category(sku_totals: DataFrame, products: DataFrame) -> DataFrame:
    enriched_df = sku_totals.join(
        products.select("sku_id", "category"), "sku_id", "left"
    )
    return enriched_df.withColumn("category", or_unknown("category"))
