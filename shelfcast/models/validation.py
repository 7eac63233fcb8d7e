"""Holdout validation, hyperparameter tuning and backtesting for forests. All splits are time-based."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HOLDOUT_WEEKS, ForestSettings
from shelfcast.functions.calendar import date_literal
from shelfcast.models.forest import DemandForest
from shelfcast.operators import demand, evaluation, features, forecasting
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.joins import union_all
from shelfcast.session import map_concurrently
from shelfcast.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema
from shelfcast.sources.tables import create_literal_df

TRIALS_SCHEMA = build_schema(
    max_depth=INT,
    min_leaf=INT,
    training_rows=LONG,
    validation_rows=LONG,
    baseline_wape=DOUBLE,
    model_wape=DOUBLE,
    chosen=BOOLEAN,
)


@dataclass(frozen=True)
class TuningResult:
    """The best settings and forest from a hyperparameter search, with one trial row per candidate."""

    settings: ForestSettings
    forest: DemandForest
    trials: DataFrame


def fit_before_holdout(
    history: DemandHistory, settings: ForestSettings
) -> DemandForest:
    """Fit a forest on the history, excluding the holdout weeks."""
    return DemandForest.fit(features.build_training_set(history), settings)


def score_holdout(history: DemandHistory, predict: forecasting.Predictor) -> DataFrame:
    """Return one-week-ahead holdout predictions from observed lags, along with the actuals and baseline."""
    return predict(evaluation.with_baseline(features.build_holdout_set(history)))


def tune(history: DemandHistory, candidates: Sequence[ForestSettings]) -> TuningResult:
    """Validate each candidate on the weeks just before the holdout, without using the holdout itself.

    Select the lowest WAPE. Ties go to the simplest forest: lower depth first, then larger leaf size.
    """
    spark = history.rows.sparkSession
    pre_holdout = history.drop_last(HOLDOUT_WEEKS)

    def evaluate_candidate(
        settings: ForestSettings,
    ) -> tuple[DemandForest, float, float]:
        forest = fit_before_holdout(pre_holdout, settings)
        metrics = evaluation.evaluate(
            score_holdout(pre_holdout, forest.predict)
        ).first()
        return forest, metrics.baseline_wape, metrics.model_wape

    forests, baseline_wapes, model_wapes = zip(
        *map_concurrently(spark, evaluate_candidate, candidates)
    )
    indices = range(len(candidates))
    best_index = min(
        indices,
        key=lambda i: (
            model_wapes[i],
            candidates[i].max_depth,
            -candidates[i].min_leaf,
        ),
    )

    num_series = pre_holdout.rows.count()
    split_sizes = [
        num_series * span.count
        for span in (
            pre_holdout.weeks.drop_last(HOLDOUT_WEEKS),
            pre_holdout.weeks.tail(HOLDOUT_WEEKS),
        )
    ]
    trials = [
        (
            settings.max_depth,
            settings.min_leaf,
            *split_sizes,
            baseline_wapes[i],
            model_wapes[i],
            i == best_index,
        )
        for i, settings in enumerate(candidates)
    ]
    return TuningResult(
        candidates[best_index],
        forests[best_index],
        create_literal_df(spark, trials, TRIALS_SCHEMA),
    )


def rolling_backtest(
    history: DemandHistory, weeks_back: Sequence[int], settings: ForestSettings
) -> DataFrame:
    """Refit and forecast recursively at each origin offset in ``weeks_back``, returning forecasts with actuals.

    To avoid leakage, best-seller selection, training and forecasting use only the weeks up to the origin.
    """
    history_with_actuals = DemandHistory(
        history.rows.withColumn("outcome", F.col("units")), history.weeks
    )

    def run_fold(offset_weeks: int) -> DataFrame:
        train_history = demand.select_top_series(
            history_with_actuals.drop_last(offset_weeks)
        ).checkpointed()
        forest = DemandForest.fit(
            features.build_weekly_features(train_history), settings
        )
        forecast = forecasting.recursive_forecast(train_history, forest.predict)
        return forecast.rows.filter(F.lit(train_history.weeks.count > 0)).select(
            date_literal(train_history.weeks.last).alias("origin"),
            "sku_id",
            evaluation.explode_horizon_outcomes(
                F.col("outcome"), train_history.weeks.count - 1
            ),
        )

    return union_all(map_concurrently(history.rows.sparkSession, run_fold, weeks_back))
