"""Summary KPIs and time series for charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_label, month_start
from shelfcast.functions.values import money_total, record, total
from shelfcast.operators.demand import DemandHistory, get_day_range
from shelfcast.operators.joins import combine_single_rows, fill_missing_groups
from shelfcast.operators.risk import compute_risk_kpis

ACTUAL = "Actual"
FORECAST = "Forecast"

DISTINCT_COUNT_COLUMNS = {
    "skus": "sku_id",
    "stores": "store_id",
    "customers": "customer_id",
}


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Return one row with the line item (not receipt) count, distinct SKUs, stores and customers, revenue and units."""
    return sales.agg(
        F.count("*").alias("transactions"),
        *[
            F.count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ],
        money_total("total_value").alias("revenue"),
        total("quantity").alias("units"),
    )


def build_business_summary(sales: DataFrame, risk: DataFrame) -> DataFrame:
    """Combine the sales and risk KPIs into a single row."""
    return combine_single_rows(sales_kpis(sales), compute_risk_kpis(risk))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue for each calendar month that has sales."""
    return _aggregate_monthly_revenue(sales).select(
        month_label(F.col("month")).alias("month"), "revenue"
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return revenue by month end from the first month to the last, filling months without sales with 0."""
    months = F.transform(
        get_day_range(sales).month_starts(), lambda first_day: record(month=first_day)
    )
    filled = fill_missing_groups(_aggregate_monthly_revenue(sales), months)
    return filled.select(F.last_day("month").alias("month_end"), "revenue")


def demand_timeline(weekly_actuals: DataFrame, forecast_table: DataFrame) -> DataFrame:
    """Union weekly actuals (``sku_id``, ``week``, ``units``) with forecasts, labelling each row in ``series``."""
    actuals = weekly_actuals.select(
        "sku_id", F.lit(ACTUAL).alias("series"), "week", F.col("units").cast("double")
    )
    forecasts = forecast_table.withColumnsRenamed(
        {"forecast_week": "week", "forecast_units": "units"}
    )
    return actuals.unionByName(
        forecasts.select("sku_id", F.lit(FORECAST).alias("series"), "week", "units")
    )


def combine_history_and_forecast(
    history: DemandHistory, forecast_table: DataFrame
) -> DataFrame:
    """Return weekly actuals, including zero-demand weeks, and forecasts for the SKUs in ``history``."""
    actuals = history.by_week().select(
        "sku_id", F.col("date").alias("week"), F.col("quantity").alias("units")
    )
    forecasts = forecast_table.join(
        history.rows.select("sku_id"), "sku_id", "left_semi"
    )
    return demand_timeline(actuals, forecasts).select(
        "sku_id", "week", "series", "units"
    )


def _aggregate_monthly_revenue(sales: DataFrame) -> DataFrame:
    dated_sales = sales.filter(F.col("sold_at").isNotNull())
    return dated_sales.groupBy(month_start(F.col("sold_at")).alias("month")).agg(
        money_total("total_value").alias("revenue")
    )
