"""Evaluate forecasts against actual sales."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import (
    AVERAGE_WEEKS,
    BASELINE_LAG,
    HISTORY_WEEKS,
    HOLDOUT_WEEKS,
    HORIZON_WEEKS,
)
from shelfcast.functions.accuracy import improvement_pct, mae, rmse, wape
from shelfcast.functions.calendar import WeekRange
from shelfcast.functions.series import seasonal_naive, row_sum, value_at
from shelfcast.functions.values import floor_at_zero, or_unknown, ratio, record, total
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.features import build_holdout_set, build_weekly_features
from shelfcast.operators.forecasting import forecast_step_columns, with_moving_average

# Baseline forecast rules in tie-break order. The first is the default.
BASELINE_RULES = ("roll_mean_4", "roll_mean_8", "lag_4", "lag_1")


def with_baseline(features: DataFrame) -> DataFrame:
    """Add ``actual`` and the naive ``baseline`` (the quantity lagged by four weeks) to feature rows."""
    return features.withColumns(
        {"actual": F.col("quantity"), "baseline": F.col(f"lag_{BASELINE_LAG}")}
    )


def score_moving_average_holdout(history: DemandHistory) -> DataFrame:
    """Return the holdout set with ``predicted``, a one-step-ahead forecast from the four-week moving average."""
    return with_baseline(build_holdout_set(history)).withColumn(
        "predicted", floor_at_zero(f"roll_mean_{AVERAGE_WEEKS}")
    )


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for ``predicted`` and ``baseline`` against ``actual``, overall or per group."""
    actual = F.col("actual")
    baseline = F.col("baseline")
    predicted = F.col("predicted")
    metrics = scored.groupBy(*by).agg(
        wape(actual, baseline).alias("baseline_wape"),
        wape(actual, predicted).alias("model_wape"),
        mae(actual, baseline).alias("baseline_mae"),
        mae(actual, predicted).alias("model_mae"),
        rmse(actual, predicted).alias("model_rmse"),
    )
    return metrics.withColumn(
        "improvement_pct", improvement_pct(F.col("baseline_wape"), F.col("model_wape"))
    )


def compute_error_by_category(scored: DataFrame) -> DataFrame:
    """Compute error magnitude and direction per category, separately for best sellers and other products."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    return scored.groupBy(or_unknown("category").alias("category"), "best_seller").agg(
        F.count_distinct("sku_id").alias("skus"),
        total(actual).alias("actual_units"),
        total(floor_at_zero(predicted - actual)).alias("over_units"),
        total(floor_at_zero(actual - predicted)).alias("under_units"),
        wape(actual, predicted).alias("model_wape"),
        wape(actual, F.col("baseline")).alias("baseline_wape"),
    )


def detect_forecast_bias(
    scored: DataFrame,
    signal_limit: float = 6,
    min_error: float = 1,
    min_share: float = 0.05,
) -> DataFrame:
    """Return the products with a persistent and material forecast bias.

    The tracking signal (cumulative error / MAE) must exceed ``signal_limit`` in absolute value; it is positive if demand
    exceeds the forecast. One sale affects the moving average for four weeks, so more than four ``missed_weeks`` must
    each be off by at least ``min_error`` units in the direction of the bias. The cumulative error must also reach
    ``min_share`` of the forecast.
    """
    error = F.col("actual") - F.col("predicted")
    missed_weeks = F.when(F.sum(error) > 0, F.count_if(error >= min_error)).otherwise(
        F.count_if(error <= -min_error)
    )
    signals = scored.groupBy("sku_id").agg(
        total("actual").alias("actual_units"),
        total("predicted").alias("forecast_units"),
        ratio(F.sum(error) * F.count("*"), F.sum(F.abs(error))).alias(
            "tracking_signal"
        ),
        missed_weeks.alias("missed_weeks"),
    )
    is_persistent = (F.abs("tracking_signal") > signal_limit) & (
        F.col("missed_weeks") > AVERAGE_WEEKS
    )
    is_material = F.abs(
        F.col("actual_units") - F.col("forecast_units")
    ) >= min_share * F.col("forecast_units")
    direction = F.when(F.col("tracking_signal") > 0, "under_forecast").otherwise(
        "over_forecast"
    )
    return signals.filter(is_persistent & is_material).withColumn(
        "direction", direction
    )


def get_backtest_origins(weeks: WeekRange) -> WeekRange:
    """Return the weeks that end a full moving-average window and are followed by a full forecast horizon."""
    return weeks.drop_first(AVERAGE_WEEKS - 1).drop_last(HORIZON_WEEKS)


def explode_horizon_outcomes(series: Column, origin: Column | int) -> Column:
    """Explode a forecast made at index ``origin`` into rows of ``horizon``, ``actual``, ``baseline`` and ``predicted``."""
    outcomes = [
        record(
            horizon=horizon,
            actual=F.get(series, origin + horizon),
            baseline=seasonal_naive(series, origin, horizon),
            predicted=predicted,
        )
        for horizon, predicted in enumerate(forecast_step_columns(), start=1)
    ]
    return F.inline(F.array(*outcomes))


def rolling_origin_backtest(history: DemandHistory) -> DataFrame:
    """Backtest the moving-average forecast from every origin, and aggregate the errors by origin and horizon."""
    forecasts = _forecast_from_origins(history, get_backtest_origins(history.weeks))
    outcomes = forecasts.select(
        F.col("date").alias("origin"),
        explode_horizon_outcomes(F.col("units"), F.col("week_index")),
    )
    actual = F.col("actual")
    predicted = F.col("predicted")
    return outcomes.groupBy("origin", "horizon").agg(
        total(actual).alias("actual_units"),
        total(predicted).alias("forecast_units"),
        wape(actual, predicted).alias("model_wape"),
        wape(actual, F.col("baseline")).alias("baseline_wape"),
        mae(actual, predicted).alias("model_mae"),
        rmse(actual, predicted).alias("model_rmse"),
    )


def forecast_intervals(history: DemandHistory, coverage_pct: int = 80) -> DataFrame:
    """Compute a prediction interval for each product's six-week total from moving-average backtest error quantiles."""
    origins = get_backtest_origins(history.weeks)
    tail_prob = Fraction(100 - coverage_pct, 100) / 2
    index = F.col("week_index")
    forecast = row_sum(forecast_step_columns())
    actual = row_sum(
        [value_at(F.col("units"), index + step) for step in range(1, HORIZON_WEEKS + 1)]
    )
    errors = (
        _forecast_from_origins(history, origins)
        .select("sku_id", (actual - forecast).alias("error"))
        .groupBy("sku_id")
        .agg(F.sort_array(F.collect_list("error")).alias("errors"))
    )
    current_forecast = with_moving_average(history.rows, history.latest(AVERAGE_WEEKS))

    def error_quantile(quantile: Fraction) -> Column:
        return F.get("errors", math.ceil(origins.count * quantile) - 1)

    def interval_bound(error_column: str) -> Column:
        return F.when(
            F.col(error_column).isNotNull(),
            floor_at_zero(F.col("forecast_6w_units") + F.col(error_column)),
        )

    intervals = current_forecast.join(errors, "sku_id", "left").select(
        "sku_id",
        forecast.alias("forecast_6w_units"),
        F.lit(origins.count).alias("origins"),
        error_quantile(tail_prob).alias("low_error"),
        error_quantile(1 - tail_prob).alias("high_error"),
    )
    return intervals.withColumns(
        {
            "lower_units": interval_bound("low_error"),
            "upper_units": interval_bound("high_error"),
        }
    )


def select_best_baseline(history: DemandHistory) -> DataFrame:
    """Select the baseline rule with the lowest pre-holdout error for each product, and evaluate it on the holdout."""
    index = F.col("week_index")
    holdout_start = history.weeks.count - HOLDOUT_WEEKS
    in_selection = (index >= HISTORY_WEEKS) & (index < holdout_start)
    in_holdout = index >= holdout_start

    def sum_abs_error(rule: str, week_filter: Column) -> Column:
        return total(
            F.when(week_filter, F.abs(F.col("quantity") - floor_at_zero(rule)))
        )

    candidates = [
        record(
            selection_error=sum_abs_error(rule, in_selection),
            order=order,
            method=rule,
            holdout_error=sum_abs_error(rule, in_holdout),
        )
        for order, rule in enumerate(BASELINE_RULES)
    ]
    # Use at least one week so that products are not dropped when the history is empty.
    span = WeekRange(history.weeks.first, max(history.weeks.count, 1))
    errors = (
        build_weekly_features(history, span)
        .groupBy("sku_id")
        .agg(
            F.least(*candidates).alias("best"),
            sum_abs_error(BASELINE_RULES[0], in_holdout).alias("default_error"),
        )
    )
    return errors.select(
        "sku_id",
        "best.method",
        "best.selection_error",
        "best.holdout_error",
        "default_error",
    )


def _forecast_from_origins(history: DemandHistory, origins: WeekRange) -> DataFrame:
    """Return one row per series and origin, with the moving-average forecast steps as of that origin."""
    lags = {
        f"known_{lag}": value_at(F.col("units"), F.col("week_index") - lag)
        for lag in range(AVERAGE_WEEKS)
    }
    return with_moving_average(
        history.by_week(origins).withColumns(lags),
        [F.col(name) for name in reversed(lags)],
    )
