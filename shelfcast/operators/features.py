"""Feature engineering for historical and future weeks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import FEATURES, HISTORY_WEEKS, HOLDOUT_WEEKS, LAGS, MEAN_WINDOWS
from shelfcast.functions.calendar import WeekRange, date_literal
from shelfcast.functions.series import row_stddev, row_mean, value_at
from shelfcast.functions.values import or_zero
from shelfcast.operators.demand import DemandHistory

PRICE_COLUMNS = ("unit_price", "cost_price")
HISTORY_FEATURES = tuple(
    name for name in FEATURES if name.startswith(("lag_", "roll_"))
)
LAG_COLUMNS = tuple(f"back_{lag}" for lag in range(HISTORY_WEEKS, 0, -1))
WEEKLY_DEMAND_COLUMNS = (
    *("sku_id", "date", "quantity", "category", "subcategory"),
    *PRICE_COLUMNS,
    *("month", "weekofyear", "year"),
    *HISTORY_FEATURES,
)


def build_history_features(
    past_values: Sequence[Column], ddof: int, known_weeks: Column | None = None
) -> dict[str, Column]:
    """Build lag and rolling features from the values of the previous eight weeks, ordered oldest first.

    If ``known_weeks`` is given, a rolling statistic is 0 until there are enough weeks of history to fill its window.
    """

    def zero_if_incomplete(statistic: Column, window_size: int) -> Column:
        return (
            statistic
            if known_weeks is None
            else F.when(known_weeks >= window_size, statistic).otherwise(0.0)
        )

    return {
        **{f"lag_{lag}": past_values[-lag] for lag in LAGS},
        **{
            f"roll_mean_{size}": zero_if_incomplete(row_mean(past_values[-size:]), size)
            for size in MEAN_WINDOWS
        },
        f"roll_std_{HISTORY_WEEKS}": zero_if_incomplete(
            row_stddev(past_values[-HISTORY_WEEKS:], ddof), HISTORY_WEEKS
        ),
    }


def build_calendar_features(week_end: Column) -> dict[str, Column]:
    """Derive the month, ISO week and calendar year from a week-ending Sunday."""
    return {
        "month": F.month(week_end),
        "weekofyear": F.weekofyear(week_end),
        "year": F.year(week_end),
    }


def lag_columns() -> list[Column]:
    """Return the eight lagged quantity columns added by :func:`build_weekly_features`, oldest first."""
    return [F.col(name) for name in LAG_COLUMNS]


def build_weekly_features(
    history: DemandHistory, span: WeekRange | None = None
) -> DataFrame:
    """Build one row per series and week in ``span`` (default: all), with its quantity and features.

    Features use only prior weeks. Null prices are filled with 0; null strings stay null.
    """
    index = F.col("week_index")
    past_values = [
        value_at(F.col("units"), index - lag) for lag in range(HISTORY_WEEKS, 0, -1)
    ]
    inputs = _with_feature_inputs(history.by_week(span), past_values)
    features = build_history_features(
        lag_columns(), ddof=1, known_weeks=index
    ) | build_calendar_features(F.col("date"))
    return inputs.withColumns(features).drop("units")


def build_demand_table(history: DemandHistory) -> DataFrame:
    """Build the zero-filled product-by-week table used by planners and models."""
    return build_weekly_features(history).select(*WEEKLY_DEMAND_COLUMNS)


def build_training_set(
    history: DemandHistory, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Build feature rows for all but the last ``holdout_weeks`` weeks. The split is chronological, never random."""
    return build_weekly_features(history, history.weeks.drop_last(holdout_weeks))


def build_holdout_set(
    history: DemandHistory, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Build feature rows for the last ``holdout_weeks`` weeks."""
    return build_weekly_features(history, history.weeks.tail(holdout_weeks))


def with_future_features(
    df: DataFrame, past_values: Sequence[Column], week_end: Column, ddof: int = 0
) -> DataFrame:
    """Add features for the future week that follows ``past_values`` and ends on the Sunday ``week_end``.

    Defaults to the population standard deviation, whereas historical weeks use the sample standard deviation.
    """
    inputs = _with_feature_inputs(df, past_values[-HISTORY_WEEKS:])
    return inputs.withColumns(
        build_history_features(lag_columns(), ddof) | build_calendar_features(week_end)
    )


def build_next_week_features(history: DemandHistory) -> DataFrame:
    """Build each product's features for the first forecast week. Returns no rows if the history is empty."""
    week_end = date_literal(history.weeks.sunday(history.weeks.count))
    df = with_future_features(
        history.rows.filter(F.lit(history.weeks.count > 0)),
        history.padded(HISTORY_WEEKS),
        week_end,
    )
    return df.select("sku_id", week_end.alias("forecast_week"), *FEATURES)


def _with_feature_inputs(df: DataFrame, past_values: Sequence[Column]) -> DataFrame:
    """Add ``past_values`` as lag columns, since several features reuse each one, and fill null prices with 0."""
    prices = {name: or_zero(name) for name in PRICE_COLUMNS if name in df.columns}
    return df.withColumns(dict(zip(LAG_COLUMNS, past_values)) | prices)
