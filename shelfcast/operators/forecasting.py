"""Recursive multi-step forecasting: each week's prediction is appended to the history used for the next.

Steps are sequential but series are independent, so each step is added as a new column on the series' row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import AVERAGE_WEEKS, HISTORY_WEEKS, HORIZON_WEEKS
from shelfcast.functions.calendar import WeekRange, date_literal
from shelfcast.functions.series import row_mean, row_sum
from shelfcast.functions.values import floor_at_zero, total
from shelfcast.operators.demand import FOREST, MOVING_AVERAGE, DemandHistory
from shelfcast.operators.features import with_future_features

PRODUCT_DETAIL_COLUMNS = ("sku_name", "category", "unit_price", "cost_price")

Predictor = Callable[[DataFrame], DataFrame]
"""Takes a DataFrame with feature columns and adds a ``predicted`` column."""


@dataclass(frozen=True)
class Forecast:
    """One row per series, with a column ``step_n`` for each of the ``horizon`` weeks after ``history_weeks``."""

    rows: DataFrame
    history_weeks: WeekRange
    horizon: int

    @property
    def steps(self) -> list[Column]:
        """The weekly forecast columns in chronological order."""
        return forecast_step_columns(self.horizon)

    def with_total(self) -> DataFrame:
        """Add ``forecast_6w_units``, the total over the horizon."""
        return self.rows.withColumn("forecast_6w_units", row_sum(self.steps))

    def by_week(self, **weekly_values: Sequence[Column]) -> DataFrame:
        """Unpivot to one row per series and ``forecast_week``, with ``forecast_units`` and any ``weekly_values``.

        Returns no rows if the history is empty, since the forecast dates cannot be derived.
        """
        weeks = self.history_weeks
        columns = {
            "forecast_week": [
                date_literal(weeks.sunday(weeks.count + step))
                for step in range(self.horizon)
            ],
            "forecast_units": self.steps,
            **weekly_values,
        }
        entries = [
            F.struct(*[values[step].alias(name) for name, values in columns.items()])
            for step in range(self.horizon)
        ]
        return self.rows.filter(F.lit(weeks.count > 0)).select(
            "*", F.inline(F.array(*entries))
        )

    def table(self) -> DataFrame:
        """Return the forecast table: one row per product and week, with product details."""
        return self.by_week().select(
            "sku_id", "forecast_week", "forecast_units", *PRODUCT_DETAIL_COLUMNS
        )


def forecast_step_columns(horizon: int = HORIZON_WEEKS) -> list[Column]:
    """Return the step columns for the first ``horizon`` forecast weeks."""
    return [F.col(f"step_{step}") for step in range(1, horizon + 1)]


def with_moving_average(
    df: DataFrame,
    past_values: Sequence[Column],
    window: int = AVERAGE_WEEKS,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Add the step columns, each the mean of up to ``window`` preceding values, floored at 0."""
    for step in range(horizon):
        inputs = [*past_values, *forecast_step_columns(step)]
        df = df.withColumn(
            f"step_{step + 1}", floor_at_zero(row_mean(inputs[-window:]))
        )
    return df


def moving_average_forecast(
    history: DemandHistory, window: int = AVERAGE_WEEKS, horizon: int = HORIZON_WEEKS
) -> Forecast:
    """Forecast with a recursive moving average. Each prediction feeds into the next, so the forecast is not flat."""
    return Forecast(
        with_moving_average(history.rows, history.latest(window), window, horizon),
        history.weeks,
        horizon,
    )


def recursive_forecast(
    history: DemandHistory,
    predict: Predictor,
    horizon: int = HORIZON_WEEKS,
    ddof: int = 0,
) -> Forecast:
    """Forecast recursively with a model. Each prediction is floored at 0 and appended to the history unrounded.

    Pass ``ddof=1`` to use the sample standard deviation, as in training, instead of the population standard deviation.
    """
    df, weeks = history.rows, history.weeks
    for step in range(horizon):
        inputs = [*history.padded(HISTORY_WEEKS), *forecast_step_columns(step)]
        # Features overwrite the price columns, so preserve the original columns in a struct during scoring.
        packed = df.withColumn("_series", F.struct(*df.columns))
        scored = predict(
            with_future_features(
                packed, inputs, date_literal(weeks.sunday(weeks.count + step)), ddof
            )
        )
        df = scored.select(
            "_series.*", floor_at_zero("predicted").alias(f"step_{step + 1}")
        )
    return Forecast(df, weeks, horizon)


def hybrid_forecast(
    history: DemandHistory,
    model_history: DemandHistory,
    predict: Predictor,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Forecast ``model_history`` with the model and other products with the moving average, labelled by ``method``."""
    fallback_history = DemandHistory(
        history.rows.join(model_history.rows.select("sku_id"), "sku_id", "left_anti"),
        history.weeks,
    )
    model_df = (
        recursive_forecast(model_history, predict, horizon)
        .table()
        .withColumn("method", F.lit(FOREST))
    )
    fallback_df = (
        moving_average_forecast(fallback_history, horizon=horizon)
        .table()
        .withColumn("method", F.lit(MOVING_AVERAGE))
    )
    return model_df.unionByName(fallback_df)


def compute_forecast_totals(forecast_table: DataFrame) -> DataFrame:
    """Aggregate a forecast table to ``forecast_6w_units`` per product."""
    return forecast_table.groupBy("sku_id").agg(
        total("forecast_units").alias("forecast_6w_units")
    )
