"""Backtest the forecast methods that need no model fitting on a shared holdout period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import HORIZON_WEEKS
from shelfcast.functions.accuracy import rmse, wape
from shelfcast.functions.calendar import WeekRange
from shelfcast.functions.values import or_zero, total
from shelfcast.operators import patterns
from shelfcast.operators.demand import (
    MOVING_AVERAGE,
    build_demand_history,
    compute_sku_volume,
)
from shelfcast.operators.forecasting import (
    compute_forecast_totals,
    moving_average_forecast,
)
from shelfcast.operators.joins import union_all
from shelfcast.operators.seasonal import seasonal_forecast


def compare_forecast_methods(
    weekly_demand: DataFrame, products: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Compute the error of six-week forecast totals per demand pattern and method, holding out the last six weeks.

    Demand patterns are also classified on the training weeks only. ``rmse_rank`` ranks by squared error, since absolute
    error favours zero forecasts on sparse demand. The result is empty if no week precedes the holdout period.
    """
    train_weeks = weeks.drop_last(HORIZON_WEEKS)
    is_train = train_weeks.contains(F.col("date"))
    train_demand = weekly_demand.filter(is_train)
    history = build_demand_history(
        train_demand, products.select("sku_id", "category"), train_weeks
    ).checkpointed()
    totals_by_method = {
        MOVING_AVERAGE: moving_average_forecast(history).with_total(),
        "croston": patterns.croston_forecast(train_demand, products, train_weeks),
        "smoothing": patterns.smoothing_forecast(train_demand, products, train_weeks),
        "seasonal": compute_forecast_totals(seasonal_forecast(history)),
    }
    actual = or_zero("units")
    predicted = F.col("forecast_6w_units")
    scores = (
        union_all(
            [
                df.select("sku_id", F.lit(method).alias("method"), predicted)
                for method, df in totals_by_method.items()
            ]
        )
        .filter(F.lit(train_weeks.count > 0))
        .join(
            patterns.demand_intermittency(train_demand, products, train_weeks), "sku_id"
        )
        .join(compute_sku_volume(weekly_demand.filter(~is_train)), "sku_id", "left")
        .groupBy("pattern", "method")
        .agg(
            F.count("*").alias("skus"),
            total(actual).alias("actual_units"),
            total(predicted).alias("forecast_units"),
            wape(actual, predicted).alias("wape"),
            rmse(actual, predicted).alias("rmse"),
        )
    )
    return scores.withColumn(
        "rmse_rank",
        F.row_number().over(Window.partitionBy("pattern").orderBy("rmse", "method")),
    )
