"""Dashboard data for each value of the category filter.

A view is ``All`` or one category. Operators that take ``by`` work on a single view by default, and on all
views at once when given the output of :func:`explode_risk_by_view` and ``by=VIEW_KEYS``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ALL, REORDER, UNKNOWN
from shelfcast.functions.values import or_zero, total
from shelfcast.operators.ranking import select_top_n, with_row_numbers
from shelfcast.operators.risk import urgency_sort_keys

VIEW_KEYS = ("category_filter",)

WORKLIST_LENGTH = 100
MAX_SKU_OPTIONS = 500

# The columns of the worklist, in display order.
WORKLIST_COLUMNS = (
    "sku_id",
    "sku_name",
    "category",
    "stock_on_hand",
    "avg_weekly_demand",
    "weeks_cover",
    "stockout_risk",
    "overstock_risk",
    "action",
    "sales_at_risk",
    "capital_locked",
)


def fill_missing_labels(risk: DataFrame) -> DataFrame:
    """Fill null categories and actions with ``Unknown``, if those columns exist."""
    return risk.fillna(
        UNKNOWN, [name for name in ("category", "action") if name in risk.columns]
    )


def filter_category(risk: DataFrame, category: str = ALL) -> DataFrame:
    """Filter risk rows to one view. A table without a category column has only the ``All`` view."""
    return (
        risk.filter(F.col("category") == category)
        if _needs_category_filter(risk, category)
        else risk
    )


def filter_forecast_by_category(
    forecast_table: DataFrame, risk: DataFrame, category: str = ALL
) -> DataFrame:
    """Filter forecast rows to one view. ``All`` keeps every product; a category keeps only its stocked products."""
    if not _needs_category_filter(risk, category):
        return forecast_table
    return forecast_table.join(filter_category(risk, category), "sku_id", "left_semi")


def explode_risk_by_view(risk: DataFrame) -> DataFrame:
    """Explode each risk row into one row per view it belongs to, identified by ``category_filter``."""
    return risk.select(_explode_category_filters(_category(risk)), "*")


def explode_forecast_by_view(forecast_table: DataFrame, risk: DataFrame) -> DataFrame:
    """Explode each forecast row into one row per view it belongs to, identified by ``category_filter``."""
    with_category = forecast_table.join(
        risk.select("sku_id", _category(risk).alias("stocked_in")), "sku_id", "left"
    )
    return with_category.select(
        _explode_category_filters(F.col("stocked_in")), *forecast_table.columns
    )


def action_counts(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count products per observed action, most frequent first. The result is empty if there is no action column."""
    if "action" not in risk.columns:
        risk = risk.withColumn("action", F.lit(UNKNOWN)).limit(0)
    return (
        risk.groupBy(*by, "action")
        .agg(F.count("*").alias("skus"))
        .orderBy(*by, F.desc("skus"), "action")
    )


def worklist(
    risk: DataFrame, limit: int = WORKLIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most urgent products, ranked in ``priority``, with whichever worklist columns exist."""
    display_columns = [name for name in WORKLIST_COLUMNS if name in risk.columns]
    default_scores = {
        name: F.lit(0.0)
        for name in ("stockout_risk", "overstock_risk")
        if name not in display_columns
    }
    ranked = select_top_n(
        risk.select(*by, *display_columns).withColumns(default_scores),
        urgency_sort_keys(),
        limit,
        "priority",
        by,
    )
    return ranked.select(*by, "priority", *display_columns)


def sku_options(
    forecast_table: DataFrame, limit: int = MAX_SKU_OPTIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` distinct product ids in sort order, numbered in ``sku_position``."""
    sku_ids = (
        forecast_table.select(*by, "sku_id")
        .filter(F.col("sku_id").isNotNull())
        .distinct()
    )
    return select_top_n(sku_ids, ["sku_id"], limit, "sku_position", by)


def build_category_options(risk: DataFrame) -> DataFrame:
    """Return the views, numbered in ``filter_position``: ``All`` first, then the sorted categories."""
    view_names = risk.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL).alias("category_filter")
    )
    if "category" in risk.columns:
        view_names = view_names.union(
            risk.select(F.col("category").cast("string"))
        ).distinct()
    ordered = with_row_numbers(
        view_names, [F.col("category_filter") != ALL, "category_filter"]
    )
    return ordered.select(
        "category_filter", F.col("position").cast("int").alias("filter_position")
    )


def filter_options(forecast_table: DataFrame, risk: DataFrame) -> DataFrame:
    """Return every view with its product options. A view with no products gets one row with ``sku_position`` 0."""
    view_skus = sku_options(
        explode_forecast_by_view(forecast_table.select("sku_id"), risk), by=VIEW_KEYS
    )
    options = build_category_options(risk).join(view_skus, list(VIEW_KEYS), "left")
    return options.select(
        *VIEW_KEYS,
        "filter_position",
        or_zero("sku_position").alias("sku_position"),
        "sku_id",
    )


def build_overview(risk: DataFrame, panels: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per view summarizing the initial state of its panels, with the first product selected.

    A metric is null if the risk table lacks its column, or if the view has no product options.
    """

    def null_if_missing(column: str, metric: Column, data_type: str) -> Column:
        return metric if column in risk.columns else F.lit(None).cast(data_type)

    default_skus = (
        panels["filter_options"]
        .filter(F.col("sku_position") <= 1)
        .select(*VIEW_KEYS, "sku_id")
    )
    # Add a placeholder row per view so that views without risk rows still appear in the totals.
    by_view = (
        explode_risk_by_view(risk)
        .withColumn("_listed", F.lit(True))
        .unionByName(default_skus.select(*VIEW_KEYS), True)
    )
    counts = by_view.groupBy(*VIEW_KEYS).agg(
        F.count("_listed").alias("risk_skus"),
        null_if_missing("action", F.count_if(F.col("action") == REORDER), "long").alias(
            "reorder_skus"
        ),
    )
    worklists = (
        panels["worklists"]
        .unionByName(default_skus.select(*VIEW_KEYS), True)
        .groupBy(*VIEW_KEYS)
    )
    worklists = worklists.agg(
        null_if_missing("sales_at_risk", total("sales_at_risk"), "double").alias(
            "at_risk"
        )
    )
    timelines = panels["timelines"].join(default_skus, "sku_id").groupBy(*VIEW_KEYS)
    timelines = timelines.agg(
        F.count("*").cast("int").alias("timeline_weeks"),
        F.sum("units").alias("timeline_units"),
    )
    joined = (
        default_skus.join(counts, list(VIEW_KEYS))
        .join(worklists, list(VIEW_KEYS))
        .join(timelines, list(VIEW_KEYS), "left")
    )
    return joined.select(
        *counts.columns,
        F.lit(sum(name in risk.columns for name in WORKLIST_COLUMNS)).alias(
            "worklist_columns"
        ),
        F.col("at_risk").alias("worklist_sales_at_risk"),
        F.col("sku_id").alias("selected_sku"),
        "timeline_weeks",
        "timeline_units",
        *[
            panels["tiles"].select(name).scalar().alias(name)
            for name in ("revenue", "model_wape")
        ],
        panels["revenue_trend"]
        .agg(F.count("*").cast("int"))
        .scalar()
        .alias("trend_months"),
    )


def _needs_category_filter(risk: DataFrame, category: str) -> bool:
    return category != ALL and "category" in risk.columns


def _category(risk: DataFrame) -> Column:
    return F.col("category") if "category" in risk.columns else F.lit(ALL)


def _explode_category_filters(category: Column) -> Column:
    views = F.when(category != ALL, F.array(F.lit(ALL), category)).otherwise(
        F.array(F.lit(ALL))
    )
    return F.explode(views).alias("category_filter")
