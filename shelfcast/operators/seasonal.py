"""Forecasting with prior-year seasonality, which a moving average cannot capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HISTORY_WEEKS, HORIZON_WEEKS
from shelfcast.functions.series import row_mean, value_at
from shelfcast.functions.values import floor_at_zero, or_unknown, ratio
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.forecasting import Forecast
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.risk import mean_recent_demand
from shelfcast.sources.scratch import measured

WEEKS_PER_YEAR = 52

# Covers the recent weeks and the same weeks of the prior year.
SEASONAL_LOOKBACK_WEEKS = WEEKS_PER_YEAR + HISTORY_WEEKS


def seasonal_forecast(history: DemandHistory) -> DataFrame:
    """Forecast each week by scaling a SKU's recent mean weekly demand by its category's ``seasonal_factor``.

    The factor is the category's demand in the same week last year, divided by a baseline: its mean over the recent
    weeks a year earlier. SKU-level demand is too sparse for per-SKU factors. Without a positive baseline, it is 1.
    """
    steps = range(HORIZON_WEEKS)
    year_ago_index = history.weeks.count - WEEKS_PER_YEAR
    products = history.rows.withColumn("category", or_unknown("category"))
    baseline = F.sum(
        row_mean(
            [
                value_at(F.col("units"), index)
                for index in range(year_ago_index - HISTORY_WEEKS, year_ago_index)
            ]
        )
    )
    has_baseline = (baseline > 0) & F.lit(
        history.weeks.count >= SEASONAL_LOOKBACK_WEEKS
    )
    factors = [
        F.when(
            has_baseline,
            floor_at_zero(
                ratio(F.sum(value_at(F.col("units"), year_ago_index + step)), baseline)
            ),
        ).otherwise(1.0)
        for step in steps
    ]
    category_factors = measured(
        products.groupBy("category").agg(F.array(*factors).alias("factors"))
    )

    weekly_factors = [F.get("factors", step) for step in steps]
    forecasts = join_dimension(
        products.withColumn("level", floor_at_zero(mean_recent_demand(history))),
        category_factors,
        "category",
    )
    forecasts = forecasts.withColumns(
        {f"step_{step + 1}": F.col("level") * weekly_factors[step] for step in steps}
    )
    weekly_forecasts = Forecast(forecasts, history.weeks, HORIZON_WEEKS).by_week(
        seasonal_factor=weekly_factors
    )
    return weekly_forecasts.select(
        "sku_id", "category", "forecast_week", "seasonal_factor", "forecast_units"
    )
