"""Training, evaluation and inference jobs for the random forest demand models."""

from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import job
from shelfcast.config import (
    BEST_SELLER_FOREST,
    DEFAULT_POLICY,
    FEATURES,
    HOLDOUT_WEEKS,
    PROMO_FEATURES,
    ForestSettings,
    RiskPolicy,
)
from shelfcast.functions.values import or_unknown
from shelfcast.models.category_forests import CategoryForests
from shelfcast.models.forest import DemandForest
from shelfcast.models.validation import (
    fit_before_holdout,
    rolling_backtest,
    score_holdout,
    tune,
)
from shelfcast.operators import (
    demand,
    evaluation,
    features,
    forecasting,
    promotions,
    risk,
)
from shelfcast.operators.demand import DemandHistory
from shelfcast.plans.inputs import Inputs
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources.schemas import LONG, build_schema
from shelfcast.sources.tables import ResultFolder, create_literal_df

# Hyperparameters for experiments that fit multiple forests or train on all products.
STUDY_FOREST = ForestSettings(trees=40, max_depth=8, groves=1)
ALL_PRODUCTS_FOREST = ForestSettings(trees=16, max_depth=8, min_leaf=5, groves=1)
TUNING_FOREST = ForestSettings(trees=16, groves=2)

TUNING_DEPTHS = (6, 10, 14)
TUNING_MIN_LEAF_SIZES = (2, 10)

# Backtest forecast origins, in weeks before the last week of history.
BACKTEST_WEEKS_BACK = (6, 12, 18)

HOLDOUT_COLUMNS = ("sku_id", "date", "actual", "baseline", "predicted")


def load_best_seller_history(
    inputs: Inputs, test_weeks: int = HOLDOUT_WEEKS
) -> DemandHistory:
    """Load the best-seller demand history, requiring at least one training week in addition to ``test_weeks``."""
    demand.require_weeks(inputs.weeks, test_weeks + 1)
    return demand.build_best_seller_history(inputs.sales, inputs.products, inputs.weeks)


@job
def train_demand_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = BEST_SELLER_FOREST,
) -> DataFrame:
    """Train and save the best-seller forest, and return its one-week-ahead holdout predictions."""
    history = load_best_seller_history(Inputs(spark, input_dir))
    forest = fit_before_holdout(history, settings)
    forest.save(ResultFolder(spark, output_dir).path("model"))
    return score_holdout(history, forest.predict).select(*HOLDOUT_COLUMNS)


@job
def forest_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = BEST_SELLER_FOREST,
) -> DataFrame:
    """Save one-week-ahead holdout metrics comparing the forest with the naive baseline."""
    history = load_best_seller_history(Inputs(spark, input_dir))
    scored = score_holdout(history, fit_before_holdout(history, settings).predict)
    return ResultFolder(spark, output_dir).save_record(
        "metrics", evaluation.evaluate(scored)
    )


@job
def forest_feature_importance(
    spark: SparkSession, input_dir: str, settings: ForestSettings = BEST_SELLER_FOREST
) -> DataFrame:
    """Compute feature importances for the best-seller forest."""
    training = features.build_training_set(
        load_best_seller_history(Inputs(spark, input_dir))
    )
    return DemandForest.fit(training, settings).feature_importance(training)


@job
def hybrid_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    settings: ForestSettings = BEST_SELLER_FOREST,
) -> DataFrame:
    """Save a six-week forecast using the forest for best sellers and the moving average for all other products."""
    inputs = Inputs(spark, input_dir)
    best_seller_history = load_best_seller_history(inputs)
    forest = fit_before_holdout(best_seller_history, settings)
    forecast = forecasting.hybrid_forecast(
        inputs.recent_history(), best_seller_history, forest.predict
    )
    return ResultFolder(spark, output_dir, table_format).save("forecast", forecast)


@job
def hybrid_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    settings: ForestSettings = BEST_SELLER_FOREST,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the hybrid forecast and the resulting risk scores, most urgent product first."""
    inputs = Inputs(spark, input_dir)
    results = ResultFolder(spark, output_dir, table_format)
    forecast = hybrid_forecast(spark, input_dir, results.root, table_format, settings)
    scores = risk.score_risk(
        inputs.inventory,
        risk.build_demand_outlook(inputs.recent_history(), forecast),
        policy,
    )
    return results.save("risk_scores", risk.sort_by_urgency(scores))


@job
def score_next_week(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Predict next week's best-seller demand with a saved forest, without retraining."""
    forest = DemandForest.load(spark, model_dir)
    inputs = Inputs(spark, input_dir)
    features_df = features.build_next_week_features(
        demand.build_best_seller_history(inputs.sales, inputs.products, inputs.weeks)
    )
    return forest.predict(features_df, "forecast_units").select(
        "sku_id", "forecast_week", "forecast_units"
    )


@job
def saved_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = BEST_SELLER_FOREST,
) -> DataFrame:
    """Train, save and reload the forest, and return next week's predictions from the fitted and reloaded models."""
    history = load_best_seller_history(Inputs(spark, input_dir))
    model_dir = ResultFolder(spark, output_dir).path("model")
    forest = fit_before_holdout(history, settings)
    forest.save(model_dir)
    scored = forest.predict(features.build_next_week_features(history), "fitted_units")
    comparison = DemandForest.load(spark, model_dir).predict(scored, "reloaded_units")
    return comparison.select(
        "sku_id", "forecast_week", "fitted_units", "reloaded_units"
    )


@job
def forest_all_skus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ALL_PRODUCTS_FOREST,
) -> DataFrame:
    """Train a single forest on all products, and save the model, holdout predictions and metrics."""
    history = _load_all_products_history(Inputs(spark, input_dir))
    results = ResultFolder(spark, output_dir)
    forest = fit_before_holdout(history, settings)
    scored, _ = run_concurrently(
        spark,
        lambda: results.save(
            "whole_range_holdout",
            score_holdout(history, forest.predict).select(*HOLDOUT_COLUMNS),
        ),
        lambda: forest.save(results.path("whole_range_model")),
    )
    results.save_record("whole_range_metrics", evaluation.evaluate(scored))
    return scored


@job
def forest_per_category(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ALL_PRODUCTS_FOREST,
) -> DataFrame:
    """Train and save one forest per category, and score each holdout row with its category's model."""
    history = _load_all_products_history(Inputs(spark, input_dir))
    forests = CategoryForests.fit(features.build_training_set(history), settings)
    forests.save(spark, ResultFolder(spark, output_dir).path("category_models"))
    scored = score_holdout(history, forests.predict)
    return scored.select(
        "sku_id", "date", "category", "training_rows", "actual", "baseline", "predicted"
    )


@job
def forest_promo_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = STUDY_FOREST,
) -> DataFrame:
    """Score the best-seller holdout with and without promotion features, and save both models' metrics."""
    inputs = Inputs(spark, input_dir)
    results = ResultFolder(spark, output_dir)
    history = load_best_seller_history(inputs)
    with_calendars = promotions.with_promo_calendars(
        history.rows, inputs.promotions, history.weeks
    )
    history = DemandHistory(with_calendars, history.weeks).checkpointed()

    feature_sets = {"plain": FEATURES, "promo": FEATURES + PROMO_FEATURES}
    training = promotions.with_promo_features(features.build_training_set(history))
    forests = map_concurrently(
        spark,
        lambda cols: DemandForest.fit(training, settings, cols),
        feature_sets.values(),
    )
    scored = evaluation.with_baseline(
        promotions.with_promo_features(features.build_holdout_set(history))
    )
    for name, forest in zip(feature_sets, forests):
        scored = forest.predict(scored, f"predicted_{name}")

    prediction_cols = [f"predicted_{name}" for name in feature_sets]
    scored = scored.select(
        "sku_id", "date", *PROMO_FEATURES, "actual", "baseline", *prediction_cols
    )
    scored = results.save("promo_holdout", scored)
    by_model = scored.withColumnsRenamed(dict(zip(prediction_cols, feature_sets)))
    by_model = by_model.unpivot(
        ["actual", "baseline"], list(feature_sets), "model", "predicted"
    )
    results.save("promo_metrics", evaluation.evaluate(by_model, by=["model"]))
    return scored


@job
def forest_rolling_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = STUDY_FOREST,
) -> DataFrame:
    """Backtest the forest's six-week forecast, refitting at each origin, and save metrics by origin and horizon."""
    inputs = Inputs(spark, input_dir)
    results = ResultFolder(spark, output_dir)
    history = inputs.history(
        inputs.products.select("sku_id", *features.PRICE_COLUMNS)
    ).checkpointed()
    forecasts = results.save(
        "backtest_forecasts", rolling_backtest(history, BACKTEST_WEEKS_BACK, settings)
    )
    results.save(
        "backtest_metrics", evaluation.evaluate(forecasts, by=["origin", "horizon"])
    )
    return forecasts


@job
def forest_tuning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = TUNING_FOREST,
) -> DataFrame:
    """Grid search depth and leaf size on the nine weeks before the holdout, and save the best model and settings."""
    history = load_best_seller_history(Inputs(spark, input_dir), 2 * HOLDOUT_WEEKS)
    results = ResultFolder(spark, output_dir)
    grid = [
        replace(settings, max_depth=depth, min_leaf=leaf)
        for depth, leaf in product(TUNING_DEPTHS, TUNING_MIN_LEAF_SIZES)
    ]
    tuning = tune(history, grid)
    tuning.forest.save(results.path("tuned_model"))
    best_params = asdict(tuning.settings)
    schema = build_schema(**dict.fromkeys(best_params, LONG))
    results.save_record(
        "tuned_settings", create_literal_df(spark, [best_params.values()], schema)
    )
    return results.save("tuning_trials", tuning.trials)


def _load_all_products_history(inputs: Inputs) -> DemandHistory:
    demand.require_weeks(inputs.weeks, HOLDOUT_WEEKS + 1)
    products = inputs.products.select(
        "sku_id", or_unknown("category").alias("category"), *features.PRICE_COLUMNS
    )
    return inputs.history(products).checkpointed()
