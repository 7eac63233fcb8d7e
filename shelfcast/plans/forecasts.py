"""Statistical forecasting and evaluation jobs that cover all products and need no random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.config import HISTORY_WEEKS, HOLDOUT_WEEKS, HORIZON_WEEKS
from shelfcast.models.linear import LinearDemandModel
from shelfcast.operators import (
    demand,
    evaluation,
    features,
    forecasting,
    hierarchy,
    new_products,
    patterns,
    scoreboard,
    seasonal,
)
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import ResultFolder

# The holdout period plus the lookback window needed to compute its features.
HOLDOUT_LOOKBACK_WEEKS = HOLDOUT_WEEKS + HISTORY_WEEKS


@job
def moving_average_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Save a six-week forecast for every product using a recursive four-week moving average."""
    return ResultFolder(spark, output_dir, table_format).save(
        "forecast", Inputs(spark, input_dir).forecast().table()
    )


@job
def intermittent_demand_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast with Croston's method, which suits slow-moving products whose four-week mean is usually zero."""
    inputs = Inputs(spark, input_dir)
    return patterns.croston_forecast(
        demand.weekly_units(inputs.sales), inputs.products, inputs.weeks
    )


@job
def smoothing_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast with exponential smoothing, using the best-fitting smoothing factor for each product."""
    inputs = Inputs(spark, input_dir)
    return patterns.smoothing_forecast(
        demand.weekly_units(inputs.sales), inputs.products, inputs.weeks
    )


@job
def coherent_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Save a six-week forecast reconciled across the product, category and chain levels.

    Each level gets an independent exponential smoothing base forecast. Reconciliation finds the coherent,
    non-negative forecast closest to these, adjusting the base forecasts with the largest past errors the most.
    """
    inputs = Inputs(spark, input_dir)
    base = hierarchy.compute_base_forecasts(
        demand.weekly_units(inputs.sales), inputs.products, inputs.weeks
    )
    return ResultFolder(spark, output_dir, table_format).save(
        "coherent_forecast", hierarchy.reconcile(base)
    )


@job
def coherent_forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the reconciled forecast against the base and bottom-up forecasts on the last six weeks."""
    inputs = Inputs(spark, input_dir)
    demand.require_weeks(inputs.weeks, HORIZON_WEEKS + 1)
    return hierarchy.backtest(
        checkpoint(demand.weekly_units(inputs.sales)), inputs.products, inputs.weeks
    )


@job
def linear_recursive_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a global linear model as a low-cost challenger, and forecast six weeks recursively."""
    inputs = Inputs(spark, input_dir)
    demand.require_weeks(inputs.weeks, HOLDOUT_WEEKS + 1)
    history = inputs.history(inputs.products.select("sku_id")).checkpointed()
    model = LinearDemandModel.fit(features.build_training_set(history))
    model.save(spark, ResultFolder(spark, output_dir).path("linear_model.json"))
    forecast = forecasting.recursive_forecast(history, model.predict)
    return forecast.by_week().select("sku_id", "forecast_week", "forecast_units")


@job
def seasonal_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast six weeks from each product's recent demand and its category's prior-year seasonality."""
    inputs = Inputs(spark, input_dir)
    weeks = inputs.weeks.tail(seasonal.SEASONAL_LOOKBACK_WEEKS)
    weekly = demand.weekly_units(inputs.sales.filter(weeks.contains(F.col("sold_at"))))
    history = demand.build_demand_history(
        weekly, inputs.products.select("sku_id", "category"), weeks
    )
    return seasonal.seasonal_forecast(history.checkpointed())


@job
def new_sku_forecast(
    spark: SparkSession, input_dir: str, active_weeks: int = new_products.ACTIVE_WEEKS
) -> DataFrame:
    """Forecast products with no sales history (cold start) from similar products, instead of predicting zero.

    Only products that sold within the last ``active_weeks`` weeks are used as peers.
    """
    inputs = Inputs(spark, input_dir)
    return new_products.forecast_new_products(
        inputs.recent_history(), inputs.raw_sales, active_weeks
    )


@job
def launch_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-category sales curves for the first 13 weeks after launch, to help size initial stock."""
    inputs = Inputs(spark, input_dir)
    return new_products.launch_curves(inputs.history(), inputs.launches)


@job
def fallback_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one-week-ahead holdout metrics comparing the moving average with the naive baseline."""
    scored = evaluation.score_moving_average_holdout(
        Inputs(spark, input_dir).recent_history(HOLDOUT_LOOKBACK_WEEKS)
    )
    return ResultFolder(spark, output_dir).save_record(
        "metrics", evaluation.evaluate(scored)
    )


@job
def forecast_error_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute moving-average forecast error and bias by category and best-seller flag."""
    inputs = Inputs(spark, input_dir)
    products = demand.flag_best_sellers(
        inputs.products, demand.compute_sku_volume(inputs.sales)
    )
    scored = evaluation.score_moving_average_holdout(
        inputs.recent_history(HOLDOUT_LOOKBACK_WEEKS, products)
    )
    return evaluation.compute_error_by_category(scored)


@job
def forecast_bias_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the products that the moving average consistently over- or under-forecasts."""
    history = Inputs(spark, input_dir).recent_history(HOLDOUT_LOOKBACK_WEEKS)
    return evaluation.detect_forecast_bias(
        evaluation.score_moving_average_holdout(history)
    )


@job
def rolling_origin_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the six-week moving-average forecast from every past week, with metrics by origin and horizon."""
    return evaluation.rolling_origin_backtest(Inputs(spark, input_dir).history())


@job
def best_baseline_per_sku(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the baseline method with the best historical fit for each product, and evaluate it on the holdout."""
    return evaluation.select_best_baseline(Inputs(spark, input_dir).history())


@job
def forecast_method_scoreboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the accuracy of the non-ML forecast methods by demand pattern over the last six weeks."""
    inputs = Inputs(spark, input_dir)
    return scoreboard.compare_forecast_methods(
        checkpoint(demand.weekly_units(inputs.sales)), inputs.products, inputs.weeks
    )


@job
def forecast_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 80% prediction intervals for each product's six-week forecast from its past forecast errors."""
    return evaluation.forecast_intervals(Inputs(spark, input_dir).history())
