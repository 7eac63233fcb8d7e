"""Planning based on each product's demand level since its last level shift.

The risk table uses the last eight weeks and the moving average the last four, even if a shift falls within that
window. The current level uses all the weeks since the shift and none before it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_POLICY, HORIZON_WEEKS, RiskPolicy
from shelfcast.functions.accuracy import rmse, wape
from shelfcast.functions.calendar import date_literal
from shelfcast.functions.series import row_sum
from shelfcast.functions.values import floor_at_zero, ratio, record, total
from shelfcast.operators.demand import MOVING_AVERAGE, DemandHistory
from shelfcast.operators.forecasting import moving_average_forecast
from shelfcast.operators.level_shifts import segment_demand
from shelfcast.operators.risk import build_demand_outlook, score_risk, with_risk_scores

# Maximum age, in weeks, at which a level shift counts as recent.
RECENT_WEEKS = 13


def get_current_levels(history: DemandHistory) -> DataFrame:
    """Return each product's latest segment, with ``level_units``: six weeks of its mean demand, floored at 0."""
    latest_segments = segment_demand(history).filter(
        F.col("last_week") == date_literal(history.weeks.last)
    )
    return latest_segments.withColumn(
        "level_units", _scale_to_horizon(F.col("mean_units"))
    )


def score_level_shift_risk(
    history: DemandHistory,
    inventory: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    recent_weeks: int = RECENT_WEEKS,
) -> DataFrame:
    """Score the risk of stocked products with a recent level shift, assuming the new level persists.

    ``planned_action`` comes from the risk table. ``action``, weeks of cover and the monetary amounts use the new level.
    """
    history = history.checkpointed()
    recent_shifts = get_current_levels(history).filter(
        _shift_age(recent_weeks) == "recent"
    )
    baseline_risk = score_risk(
        inventory, build_demand_outlook(history), policy
    ).withColumnRenamed("action", "planned_action")
    demand_overrides = {
        "avg_weekly_demand": F.col("mean_units"),
        "forecast_6w_units": F.col("level_units"),
    }
    return with_risk_scores(
        baseline_risk.join(recent_shifts, "sku_id").withColumns(demand_overrides),
        policy,
    ).select(
        *("sku_id", "first_week", "previous_mean_units", "mean_units", "stock_on_hand"),
        *("planned_action", "action", "weeks_cover", "sales_at_risk", "capital_locked"),
    )


def backtest(history: DemandHistory, recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """Backtest the current level, moving average and all-time mean forecasts, holding out the last six weeks.

    Products are grouped by ``last_shift`` as of the cutoff: ``recent``, ``earlier`` or ``none``. The result is empty
    unless at least one week precedes the holdout.
    """
    with_actual = history.rows.withColumn(
        "actual", row_sum(history.latest(HORIZON_WEEKS))
    )
    train_history = (
        DemandHistory(with_actual, history.weeks)
        .drop_last(HORIZON_WEEKS)
        .checkpointed()
    )
    methods = {
        "current_level": F.col("level_units"),
        MOVING_AVERAGE: F.col("forecast_6w_units"),
        "all_time_mean": _scale_to_horizon(
            ratio(train_history.total(), F.lit(train_history.weeks.count))
        ),
    }
    method_forecasts = F.inline(
        F.array(
            *[record(method=name, predicted=units) for name, units in methods.items()]
        )
    )
    actual = F.col("actual")
    predicted = F.col("predicted")
    return (
        moving_average_forecast(train_history)
        .with_total()
        .join(get_current_levels(train_history), "sku_id")
        .select(_shift_age(recent_weeks).alias("last_shift"), actual, method_forecasts)
        .groupBy("last_shift", "method")
        .agg(
            F.count("*").alias("skus"),
            total(actual).alias("actual_units"),
            total(predicted).alias("forecast_units"),
            wape(actual, predicted).alias("wape"),
            rmse(actual, predicted).alias("rmse"),
        )
    )


def _scale_to_horizon(weekly_units: Column) -> Column:
    return floor_at_zero(weekly_units) * HORIZON_WEEKS


def _shift_age(recent_weeks: int) -> Column:
    recency = F.when(F.col("weeks") <= recent_weeks, "recent").otherwise("earlier")
    return F.when(F.col("previous_mean_units").isNull(), "none").otherwise(recency)
