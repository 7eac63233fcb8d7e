"""Promotion coverage, promo code audits and promotion effects on demand.

Each campaign has one target, and each product matches four: all products, its category, its brand and its SKU.
Encoding targets as join keys allows an equi-join, which avoids a cross join of products and campaigns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ALL, PROMO_FEATURES
from shelfcast.functions.calendar import DayRange, WeekRange, date_literal
from shelfcast.functions.series import row_sum
from shelfcast.functions.values import (
    combined_line_totals,
    line_totals,
    has_promotion,
    or_unknown,
    or_zero,
    ratio,
    record,
    total,
)
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.joins import join_dimension
from shelfcast.session import estimate_expansion_partitions
from shelfcast.sources.scratch import measured

# Maps each target type to the product column it matches on.
TARGET_COLUMNS = {"Category": "category", "Brand": "brand", "SKU": "sku_id"}

COMPARISON_DAYS = 28


def campaign_target_key() -> Column:
    """Return the join key for a campaign's target, or null if the target is invalid."""
    target_type = F.col("target_type")
    return F.when(target_type == ALL, ALL).when(
        target_type.isin(*TARGET_COLUMNS),
        F.concat(target_type, F.lit(":"), "target_value"),
    )


def product_target_keys() -> list[Column]:
    """Return a product's target join keys, starting with ``ALL``. A key is null if its product attribute is null."""
    return [
        F.lit(ALL),
        *[
            F.concat(F.lit(f"{target_type}:"), column)
            for target_type, column in TARGET_COLUMNS.items()
        ],
    ]


def with_promo_calendars(
    products: DataFrame, promotions: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Add each product's four target calendars for ``weeks``, as required by :func:`with_promo_features`."""
    calendars = measured(_build_target_calendars(promotions, weeks))
    all_products_calendar = (
        calendars.filter(F.col("target") == ALL).agg(F.first("calendar")).scalar()
    )
    df = products
    for i, target in enumerate(product_target_keys()[1:], start=1):
        target_calendars = calendars.withColumnRenamed("calendar", f"calendar_{i}")
        target_keys = products.select(target.alias("target"))
        df = join_dimension(
            df.withColumn("target", target),
            target_calendars,
            "target",
            key_source=target_keys,
        )
    return df.drop("target").withColumn("calendar_0", all_products_calendar)


def with_promo_features(product_weeks: DataFrame) -> DataFrame:
    """Add promotion features by looking up each row's ``week_index`` in its promotion calendars."""
    calendar_cols = [f"calendar_{i}" for i in range(len(TARGET_COLUMNS) + 1)]
    df = product_weeks.withColumns(
        {name: F.try_element_at(name, F.col("week_index")) for name in calendar_cols}
    )
    active_days_mask = F.lit(0)
    for name in calendar_cols:
        active_days_mask = active_days_mask.bitwiseOR(or_zero(f"{name}.days"))
    return df.withColumns(
        {
            "promo_count": row_sum(
                [or_zero(f"{name}.campaigns") for name in calendar_cols]
            ),
            "promo_days": F.bit_count(active_days_mask),
            "max_discount_pct": or_zero(
                F.greatest(*[f"{name}.discount" for name in calendar_cols])
            ),
        }
    ).drop(*calendar_cols)


def promo_week_features(
    products: DataFrame, promotions: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Return the campaign count, number of promotion days and maximum discount per product and week."""
    partitioned = with_promo_calendars(products, promotions, weeks).repartition(
        estimate_expansion_partitions(products), "sku_id"
    )
    features = with_promo_features(
        partitioned.withColumn("week_index", F.explode(weeks.indexes()))
    )
    return features.select(
        "sku_id", weeks.sunday_at(F.col("week_index")).alias("week"), *PROMO_FEATURES
    )


def promo_use_audit(
    sales: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Validate promo code usage against campaigns and total the lines, units and revenue per code and verdict."""
    campaigns = promotions.select(
        "promo_id",
        "start_date",
        "end_date",
        campaign_target_key().alias("target"),
        F.lit(True).alias("known"),
    )
    promo_sales = sales.filter(has_promotion(F.col("promo_id")))
    in_date_range = (
        F.col("sold_at").cast("date").between(F.col("start_date"), F.col("end_date"))
    )
    timing_fault = (
        F.when(F.col("known").isNull(), "unknown_promo")
        .when(F.col("sold_at").isNull(), "undated")
        .when(~in_date_range.eqNullSafe(True), "outside_dates")
    )
    per_sku = (
        join_dimension(promo_sales, campaigns, "promo_id", key_source=key_source)
        .groupBy("promo_id", "target", "sku_id", timing_fault.alias("timing_fault"))
        .agg(*line_totals())
        .join(
            products.select("sku_id", F.array(*product_target_keys()).alias("targets")),
            "sku_id",
            "left",
        )
    )
    target_verdict = (
        F.when(F.col("targets").isNull(), "unknown_sku")
        .when(F.array_contains("targets", F.col("target")), "valid")
        .otherwise("wrong_target")
    )
    verdict = F.coalesce("timing_fault", target_verdict).alias("verdict")
    return per_sku.groupBy("promo_id", verdict).agg(*combined_line_totals())


def promo_uplift(
    sales: DataFrame, products: DataFrame, promotions: DataFrame, period: DayRange
) -> DataFrame:
    """Compare daily demand for each campaign's products during the campaign with the preceding four weeks."""
    day = F.col("day")
    start = F.col("start_date")
    end = F.col("end_date")
    campaigns = promotions.withColumn("target", campaign_target_key())
    targets = F.explode(F.array(*product_target_keys())).alias("target")
    sku_counts = (
        products.select(targets)
        .groupBy("target")
        .agg(F.count("*").alias("covered_skus"))
    )
    daily_units = (
        sales.filter(F.col("sold_at").isNotNull())
        .groupBy("sku_id", F.col("sold_at").cast("date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .join(products, "sku_id")
        .select(targets, day, "units")
        .groupBy("target", day)
        .agg(F.sum("units").alias("units"))
    )
    first_day = F.greatest(
        F.date_sub(start, COMPARISON_DAYS), date_literal(period.first)
    )
    last_day = F.least(end, date_literal(period.last))
    observed_days = F.when(
        (start <= end) & (first_day <= last_day), F.sequence(first_day, last_day)
    )
    campaign_totals = (
        campaigns.withColumn("day", F.explode_outer(observed_days))
        .join(daily_units, ["target", "day"], "left")
        .groupBy("promo_id", "target")
        .agg(
            F.count_if(day >= start).cast("int").alias("promo_days"),
            F.count_if(day < start).cast("int").alias("before_days"),
            total(F.when(day >= start, F.col("units"))).alias("promo_units"),
            total(F.when(day < start, F.col("units"))).alias("before_units"),
        )
    )
    uplift = ratio(
        ratio("promo_units", "promo_days"), ratio("before_units", "before_days")
    )
    return campaign_totals.join(sku_counts, "target", "left").select(
        "promo_id",
        or_zero("covered_skus").alias("covered_skus"),
        *("promo_days", "before_days", "promo_units", "before_units"),
        F.when(F.col("before_units") > 0, uplift).alias("uplift"),
    )


def discount_response(history: DemandHistory) -> DataFrame:
    """Fit a linear regression of relative weekly demand on the week's average advertised discount, per category.

    Demand is normalized by each product's mean, so high- and low-volume products have equal weight. The products
    in ``history`` must include their promotion calendars.
    """
    sold_products = history.rows.select(
        "*", F.explode(F.array(history.total())).alias("sold")
    ).filter(F.col("sold") > 0)
    product_weeks = with_promo_features(
        DemandHistory(sold_products, history.weeks).by_week()
    )
    observations = product_weeks.select(
        or_unknown("category").alias("category"),
        "week_index",
        (F.col("max_discount_pct") * F.col("promo_days") / 7).alias("x"),
        ratio("quantity", ratio("sold", F.lit(history.weeks.count))).alias("y"),
    )
    has_variance = F.min("x") < F.max("x")
    return observations.groupBy("category").agg(
        F.count_if(F.col("week_index") == 0).alias("skus"),
        F.count("*").alias("sku_weeks"),
        F.avg("x").alias("mean_discount_pct"),
        F.when(has_variance, F.regr_slope("y", "x")).alias("slope"),
        F.when(has_variance, F.regr_intercept("y", "x")).alias("intercept"),
    )


def _build_target_calendars(promotions: DataFrame, weeks: WeekRange) -> DataFrame:
    """Build a map per target from week index to campaign count, 7-bit mask of active days and maximum discount."""
    start = F.col("start_date")
    end = F.col("end_date")
    week_index = F.col("week_index")
    first_week = F.greatest(weeks.index_of(start), F.lit(0))
    last_week = F.least(weeks.index_of(end), F.lit(weeks.count - 1))
    active_weeks = F.when(
        (start <= end) & (first_week <= last_week), F.sequence(first_week, last_week)
    )
    monday = F.date_sub(weeks.sunday_at(week_index), 6)
    day_mask = row_sum(
        [
            F.date_add(monday, offset).between(start, end).cast("int") * 2**offset
            for offset in range(7)
        ]
    )
    stats = record(
        campaigns=F.count("*").cast("int"),
        days=F.bit_or(day_mask),
        discount=F.max(or_zero("discount_pct")),
    )
    return (
        promotions.withColumn("week_index", F.explode(active_weeks))
        .groupBy(campaign_target_key().alias("target"), week_index)
        .agg(stats.alias("offer"))
        .groupBy("target")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(week_index, "offer"))).alias(
                "calendar"
            )
        )
    )
