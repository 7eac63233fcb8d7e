"""Tests for the random forest models: holdout accuracy, data leakage, reproducibility and persistence."""

import json
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from shelfcast.config import (
    BEST_SELLER_FOREST,
    FEATURES,
    PROMO_FEATURES,
    ForestSettings,
)
from shelfcast.errors import InputError
from shelfcast.models.category_forests import CategoryForests
from shelfcast.models.forest import DemandForest
from shelfcast.models.validation import score_holdout
from shelfcast.operators import features
from shelfcast.plans import forests
from shelfcast.plans.inputs import Inputs
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition
from tests.shops import make_demand_history, product, make_sale

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

FAST_FOREST_SETTINGS = ForestSettings(trees=9, max_depth=5, groves=2)


@pytest.fixture(scope="module")
def panel(medium_chain):
    return run_sql_definition(medium_chain, "numbered_demand").to_pandas()


@pytest.fixture(scope="module")
def cycling(spark):
    """Return a demand history with a three-week cycle, which the lag-4 baseline always mispredicts."""
    return make_demand_history(
        spark,
        **{
            f"P{n}": [(10, 50, 20)[(week + n) % 3] for week in range(40)]
            for n in range(6)
        },
    )


def assert_forecast_skill(predictions: pd.DataFrame, prediction_col="predicted"):
    squared_errors = predictions.assign(
        model=(predictions[prediction_col] - predictions.actual) ** 2,
        naive=(predictions.baseline - predictions.actual) ** 2,
    )
    per_sku = (
        squared_errors.groupby("sku_id")[["actual", "model", "naive"]]
        .sum()
        .query("actual > 0")
    )
    assert (per_sku.model < per_sku.naive).mean() > 0.5
    assert 1 / 1.5 < predictions[prediction_col].sum() / predictions.actual.sum() < 1.5
    assert (predictions[prediction_col] >= 0).all()


def assert_is_holdout(predictions: pd.DataFrame, panel: pd.DataFrame):
    holdout = panel[panel.weeks_back <= 9]
    assert len(predictions) == len(holdout)
    assert set(
        zip(
            predictions.sku_id,
            predictions.date,
            predictions.actual,
            predictions.baseline,
        )
    ) == set(zip(holdout.sku_id, holdout.date, holdout.quantity, holdout.lag_4))


def test_forest_learns_synthetic_cycle_regardless_of_partitioning(cycling):
    training_df = features.build_training_set(cycling)
    forest, repartitioned_forest = (
        DemandForest.fit(df, FAST_FOREST_SETTINGS)
        for df in (training_df, training_df.repartition(5, "month"))
    )
    predictions = score_holdout(cycling, forest.predict)

    assert max(abs(row.predicted - row.actual) for row in predictions.collect()) < 3
    assert [subforest.getNumTrees for subforest in forest.groves] == [5, 4]
    assert_same_rows(score_holdout(cycling, repartitioned_forest.predict), predictions)
    pipeline_predictions = forest.model.transform(
        features.build_holdout_set(cycling)
    ).withColumnRenamed("forest_mean", "predicted")
    assert_same_rows(
        pipeline_predictions.select("sku_id", "date", "predicted"),
        predictions.select("sku_id", "date", "predicted"),
    )


def test_bootstrapping_small_training_set_produces_distinct_trees(spark):
    training_df = features.build_training_set(
        make_demand_history(spark, A=[week * 7 % 11 for week in range(19 + 9)])
    )
    (subforest,) = DemandForest.fit(
        training_df, ForestSettings(trees=8, groves=1)
    ).groves
    assert len({tree.toDebugString.partition("\n")[2] for tree in subforest.trees}) == 8


@pytest.mark.parametrize(
    ("trees", "seed"), [(20, 0), *((1, seed) for seed in range(4))]
)
def test_empty_bootstrap_samples_do_not_bias_predictions(spark, trees, seed):
    single_row_df = features.build_training_set(make_demand_history(spark, A=[70] * 10))
    forest = DemandForest.fit(
        single_row_df, ForestSettings(trees=trees, groves=1, seed=seed)
    )
    assert forest.predict(single_row_df).first().predicted == pytest.approx(70)


def test_missing_model_or_feature_raises_descriptive_error(spark, cycling, tmp_path):
    with pytest.raises(InputError, match="holds no saved model"):
        DemandForest.load(spark, str(tmp_path))
    holdout_df = features.build_holdout_set(cycling)
    untrained_forest = DemandForest.fit(holdout_df.limit(0), FAST_FOREST_SETTINGS)
    assert {
        row.predicted for row in untrained_forest.predict(holdout_df).collect()
    } == {0}
    with pytest.raises(InputError, match="lacks required columns: lag_2"):
        untrained_forest.predict(holdout_df.drop("lag_2"))


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (forests.train_demand_forest, 10),
        (forests.forest_all_skus, 10),
        (forests.forest_per_category, 10),
        (forests.forest_tuning, 19),
    ],
)
def test_raises_on_insufficient_history(spark, tmp_path, job, needed):
    input_dir = shops.write_inputs(
        tmp_path, sales_transactions=[make_sale("A", 0), make_sale("A", needed - 2)]
    )
    with pytest.raises(InputError, match=f"at least {needed} weeks"):
        job(spark, input_dir)


def test_holdout_is_excluded_from_training(spark, tmp_path):
    sales = [make_sale("A", week, 3 if week < 11 else 1000) for week in range(20)]
    input_dir = shops.write_inputs(
        tmp_path, sales_transactions=sales, sku_master=[product("A")]
    )
    metrics = forests.forest_metrics(
        spark, input_dir, settings=FAST_FOREST_SETTINGS
    ).first()
    assert (metrics.model_mae, metrics.baseline_mae) == pytest.approx(
        (997, 997 * 4 / 9)
    )


def test_full_size_forest_beats_baseline_on_best_sellers(
    spark, medium_chain, panel, tmp_path
):
    predictions = forests.train_demand_forest(
        spark, medium_chain, str(tmp_path)
    ).toPandas()

    routing = run_sql_definition(medium_chain, "sku_forecast_routing").to_pandas()
    assert_is_holdout(
        predictions,
        panel[panel.sku_id.isin(routing[routing.method == "forest"].sku_id)],
    )
    assert_forecast_skill(predictions)
    stages = [
        json.loads(part_file.read_text())
        for part_file in tmp_path.glob("model/stages/*Forest*/metadata/part-*")
    ]
    assert sum(stage["numTrees"] for stage in stages) == BEST_SELLER_FOREST.trees == 120
    assert {
        (stage["paramMap"]["maxDepth"], stage["paramMap"]["minInstancesPerNode"])
        for stage in stages
    } == {(14, 2)}


def test_reloaded_forest_produces_identical_predictions(spark, messy_shop, tmp_path):
    comparison_rows = forests.saved_model_scoring(
        spark, messy_shop, str(tmp_path), FAST_FOREST_SETTINGS
    ).collect()
    reloaded_predictions = forests.score_next_week(
        spark, messy_shop, str(tmp_path / "model")
    ).collect()
    assert len(comparison_rows) == run_sql_definition(
        messy_shop, "sku_forecast_routing"
    )["method"].to_pylist().count("forest")
    assert all(row.fitted_units == row.reloaded_units for row in comparison_rows)
    assert sorted(map(tuple, reloaded_predictions)) == sorted(
        row[:3] for row in comparison_rows
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages[0].getInputCols() == list(
        FEATURES
    )


def test_importances_sum_to_one_and_are_zero_for_constant_features(spark, tmp_path):
    sales = [
        make_sale(sku, week, (week * step) % 7)
        for step, sku in enumerate("ABC", start=1)
        for week in range(30)
    ]
    input_dir = shops.write_inputs(
        tmp_path, sales_transactions=sales, sku_master=map(product, "ABC")
    )
    importances = (
        forests.forest_feature_importance(spark, input_dir, FAST_FOREST_SETTINGS)
        .toPandas()
        .set_index("feature")
    )

    training_pdf = (
        run_sql_definition(input_dir, "numbered_demand")
        .to_pandas()
        .query("weeks_back > 9")
    )
    assert list(importances.sort_values("feature_position").index) == list(FEATURES)
    assert importances.training_mean.to_dict() == pytest.approx(
        training_pdf[list(FEATURES)].mean().to_dict()
    )
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.sort_values("importance_rank").importance.is_monotonic_decreasing
    price_importances = importances.loc[
        ["unit_price", "cost_price"], ["importance", "importance_rank"]
    ]
    assert price_importances.values.tolist() == [[0, 10], [0, 11]]


def test_all_sku_forest_beats_baseline_and_saves_artifacts(
    spark, medium_chain, panel, tmp_path
):
    predictions = forests.forest_all_skus(spark, medium_chain, str(tmp_path)).toPandas()
    assert_is_holdout(predictions, panel)
    assert_forecast_skill(predictions)
    metrics = spark.read.json(str(tmp_path / "whole_range_metrics.json")).first()
    assert metrics.model_mae == pytest.approx(
        (predictions.predicted - predictions.actual).abs().mean()
    )
    assert DemandForest.load(
        spark, str(tmp_path / "whole_range_model")
    ).features == list(FEATURES)


def test_each_category_is_predicted_by_its_own_forest(spark, tmp_path):
    sku_specs = {"A": ("Toys/Games", 5), "B": ("Toys/Games", 5), "C": (None, 70)}
    input_dir = shops.write_inputs(
        tmp_path / "in",
        sales_transactions=[
            make_sale(sku, week, units)
            for sku, (_, units) in sku_specs.items()
            for week in range(12)
        ],
        sku_master=[
            product(sku, category=category) for sku, (category, _) in sku_specs.items()
        ],
    )
    predictions = forests.forest_per_category(spark, input_dir, str(tmp_path)).collect()
    assert sorted(
        (row.sku_id, row.category, row.training_rows, row.predicted)
        for row in predictions
    ) == sorted(
        [("A", "Toys/Games", 6, 5), ("B", "Toys/Games", 6, 5), ("C", "Unknown", 3, 70)]
        * 9
    )
    reloaded_forests = CategoryForests.load(spark, str(tmp_path / "category_models"))
    raw_category_predictions = reloaded_forests.predict(
        features.build_holdout_set(Inputs(spark, input_dir).history(), 1)
    ).collect()
    assert {row.sku_id: row.predicted for row in raw_category_predictions} == {
        "A": 5,
        "B": 5,
        "C": None,
    }


def test_promotion_features_reduce_forecast_error(spark, tmp_path):
    promo_weeks = [2, 3, 7, 12, 18, 19, 25, 28, 33, 38]
    campaign = {"discount_pct": 20.0, "target_type": "Brand", "target_value": "Acme"}
    input_dir = shops.write_inputs(
        tmp_path / "in",
        sales_transactions=[
            make_sale(sku, week, 60 if week in promo_weeks else 10)
            for sku in "ABCD"
            for week in range(40)
        ],
        sku_master=map(product, "ABCD"),
        promotions=[
            campaign | {"promo_id": f"M{week}", "start_date": day, "end_date": day}
            for week, day in (
                (week, shops.FIRST_SUNDAY + timedelta(weeks=week))
                for week in promo_weeks
            )
        ],
    )
    predictions = forests.forest_promo_features(spark, input_dir, str(tmp_path))

    assert set(map(tuple, predictions.select("actual", *PROMO_FEATURES).collect())) == {
        (10, 0, 0, 0),
        (60, 1, 1, 20),
    }
    wape_by_model = {
        row.model: row.model_wape
        for row in spark.read.parquet(str(tmp_path / "promo_metrics")).collect()
    }
    assert wape_by_model["promo"] < 1 and wape_by_model["plain"] > 20


def test_rolling_backtest_does_not_leak_future_data(spark, tmp_path):
    sales = [
        make_sale(f"P{n:03}", week, 4 if week < 10 else 900)
        for n in range(100)
        for week in range(16)
    ]
    skus = [f"P{n:03}" for n in range(100)] + ["late_hit"]
    input_dir = shops.write_inputs(
        tmp_path / "in",
        sales_transactions=[*sales, make_sale("late_hit", 10, 10**6)],
        sku_master=map(product, skus),
    )
    backtest_pdf = forests.forest_rolling_backtest(
        spark, input_dir, str(tmp_path)
    ).toPandas()

    origins = [shops.FIRST_SUNDAY + timedelta(weeks=week) for week in (3, 9)]
    assert backtest_pdf.groupby("origin").size().to_dict() == dict.fromkeys(
        origins, 600
    )
    assert "late_hit" not in set(backtest_pdf.sku_id)
    assert set(
        zip(
            backtest_pdf.origin,
            backtest_pdf.actual,
            backtest_pdf.baseline,
            backtest_pdf.predicted,
        )
    ) == {
        (origins[0], 4, 4, 4),
        (origins[1], 900, 4, 4),
    }
    assert spark.read.parquet(str(tmp_path / "backtest_metrics")).count() == 12


def test_tuning_excludes_holdout_and_breaks_ties_by_simplest_model(spark, tmp_path):
    sales = [
        make_sale(sku, week, 5 if week < 3 else 10 if week < 12 else 999)
        for sku in "AB"
        for week in range(21)
    ]
    input_dir = shops.write_inputs(
        tmp_path / "in", sales_transactions=sales, sku_master=map(product, "AB")
    )
    trials = forests.forest_tuning(spark, input_dir, str(tmp_path)).collect()

    assert sorted(row[:2] for row in trials) == [
        (6, 2),
        (6, 10),
        (10, 2),
        (10, 10),
        (14, 2),
        (14, 10),
    ]
    assert {
        (row.training_rows, row.validation_rows, row.model_wape) for row in trials
    } == {(6, 18, 50)}
    assert [row[:2] for row in trials if row.chosen] == [(6, 10)]
    saved_settings = spark.read.json(str(tmp_path / "tuned_settings.json")).first()
    assert (saved_settings.max_depth, saved_settings.min_leaf) == (6, 10)
    assert (
        DemandForest.load(spark, str(tmp_path / "tuned_model"))
        .groves[0]
        .getMinInstancesPerNode()
        == 10
    )
