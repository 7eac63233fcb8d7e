"""Tests for recursive forecasts, the linear model and error metrics."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.models.linear import LINEAR_FEATURES, LinearDemandModel
from shelfcast.operators import evaluation, features, forecasting, seasonal
from shelfcast.plans.forecasts import (
    forecast_method_scoreboard,
    linear_recursive_forecast,
)
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition, run_sql
from tests.shops import create_df, make_demand_history


def weekly_values(df, column="forecast_units"):
    values_by_sku = {}
    for row in df.orderBy("forecast_week").collect():
        values_by_sku.setdefault(row.sku_id, []).append(row[column])
    return values_by_sku


def test_moving_average_recurses_on_forecasts_clipped_at_zero(spark):
    history = make_demand_history(
        spark, A=[4, 0, 8, 4], idle=[0, 0, 0, 0], returned=[-20, 0, 0, 4]
    )
    forecast = weekly_values(forecasting.moving_average_forecast(history).table())
    assert forecast["A"] == [4, 4, 5, 4.25, 4.3125, 4.390625]
    assert forecast["idle"] == [0] * 6
    assert forecast["returned"][:3] == [0, 1, 1.25]


def test_six_week_total_matches_closed_form(spark):
    total = (
        forecasting.moving_average_forecast(
            make_demand_history(spark, A=[99, 3, 1, 4, 15])
        )
        .with_total()
        .first()
    )
    assert (
        total.forecast_6w_units == (2869 * 3 + 5369 * 1 + 7369 * 4 + 8969 * 15) / 4096
    )


def test_moving_average_uses_available_weeks_for_short_history(spark):
    forecast = forecasting.moving_average_forecast(
        make_demand_history(spark, A=[2, 6]), horizon=4
    )
    assert weekly_values(forecast.table()) == {"A": [4, 4, 4, 4.5]}


def test_window_and_horizon_are_configurable(spark):
    forecast = forecasting.moving_average_forecast(
        make_demand_history(spark, A=[16] + [0] * 7), window=8, horizon=12
    )
    values = weekly_values(forecast.table())["A"]
    assert (len(values), values[:2]) == (12, [2, 0.25])


def test_recursive_forecast_uses_clipped_predictions_and_updated_calendar_features(
    spark,
):
    def predict(df):
        return df.withColumn("predicted", F.col("lag_1") + F.col("weekofyear") - 4)

    # The history ends in ISO week 1, so the six-week horizon covers weeks 2 to 7.
    forecast = forecasting.recursive_forecast(
        make_demand_history(spark, A=[1] * 10), predict
    )
    assert weekly_values(forecast.table()) == {"A": [0, 0, 0, 1, 3, 6]}


def test_hybrid_forecast_assigns_one_method_per_sku(spark):
    def predict(df):
        return df.withColumn("predicted", F.lit(7.0))

    forecast_df = forecasting.hybrid_forecast(
        make_demand_history(spark, A=[1] * 8, B=[2] * 8),
        make_demand_history(spark, A=[1] * 8),
        predict,
    )
    assert weekly_values(forecast_df) == {"A": [7] * 6, "B": [2] * 6}
    assert weekly_values(forecast_df, "method") == {
        "A": ["forest"] * 6,
        "B": ["moving_average"] * 6,
    }


@pytest.mark.parametrize(
    ("rows", "metrics"),
    [
        ([(2, 0, 1), (0, 2, 1), (4, 4, 4), (4, 8, 2)], (80, 40, 2, 1, 1.224745, 50)),
        ([(0, 0, 1), (0, 0, 2)], (0, 300, 0, 1.5, 1.581139, -30_000)),
        ([], (0, 0, 0, 0, 0, 0)),
    ],
)
def test_metrics_aggregate_all_rows_and_avoid_division_by_zero(spark, rows, metrics):
    predictions = create_df(
        spark, "actual long, baseline double, predicted double", rows
    )
    assert tuple(evaluation.evaluate(predictions).first()) == pytest.approx(metrics)


def test_seasonal_forecast_scales_prior_year_pattern_to_current_level(spark):
    last_year = [10] * 8 + [10, 20, 30, 5, 10, 10]
    history = make_demand_history(
        spark, old=last_year + [10] * 38 + [20] * 8, launched=[0] * 52 + [2] * 8
    )
    forecast = weekly_values(seasonal.seasonal_forecast(history))
    assert forecast == {"old": [20, 40, 60, 10, 20, 20], "launched": [2, 4, 6, 1, 2, 2]}


def test_scoreboard_evaluates_forecasts_built_only_from_sales_before_origin(
    spark, messy_shop, tmp_path
):
    tables = shops.make_messy_tables()
    origin = shops.FIRST_MONDAY + timedelta(weeks=24)
    training_sales = [
        sale
        for sale in tables["sales_transactions"]
        if sale["sold_at"] and sale["sold_at"] < origin
    ]
    training_dir = shops.write_inputs(
        tmp_path, **(tables | {"sales_transactions": training_sales})
    )
    expected = run_sql(
        messy_shop,
        """WITH totals AS (
             SELECT sku_id, 'moving_average' AS method, sum(forecast_units) AS forecast FROM average GROUP BY 1
             UNION ALL SELECT sku_id, 'seasonal', sum(forecast_units) FROM seasonal GROUP BY 1
             UNION ALL SELECT sku_id, 'croston', forecast_6w_units FROM croston
             UNION ALL SELECT sku_id, 'smoothing', forecast_6w_units FROM smoothing
           ), sold AS (SELECT sku_id, sum(quantity) AS actual FROM panel WHERE weeks_back <= 6 GROUP BY 1)
           SELECT pattern, method, count(*) AS skus, sum(actual)::BIGINT AS actual_units,
                  sum(forecast) AS forecast_units,
                  100 * sum(abs(actual - forecast)) / greatest(sum(abs(actual)), 1) AS wape,
                  sqrt(avg(pow(actual - forecast, 2))) AS rmse,
                  (row_number() OVER (PARTITION BY pattern ORDER BY rmse, method))::INT AS rmse_rank
           FROM totals JOIN sold USING (sku_id) JOIN patterns USING (sku_id) GROUP BY 1, 2""",
        average=run_sql_definition(training_dir, "moving_average_forecast"),
        seasonal=run_sql_definition(training_dir, "seasonal_forecast"),
        croston=run_sql_definition(training_dir, "intermittent_demand_forecast"),
        smoothing=run_sql_definition(training_dir, "smoothing_forecast"),
        patterns=run_sql_definition(training_dir, "demand_intermittency"),
        panel=run_sql_definition(messy_shop, "numbered_demand"),
    )
    assert_same_rows(forecast_method_scoreboard(spark, messy_shop), expected)


def fit_least_squares(training_pdf):
    feature_matrix = training_pdf[list(LINEAR_FEATURES)].to_numpy()
    labels = training_pdf.quantity.to_numpy()
    weights = np.linalg.pinv(
        feature_matrix - feature_matrix.mean(axis=0), rcond=1e-10
    ) @ (labels - labels.mean())
    return labels.mean() - feature_matrix.mean(axis=0) @ weights, weights


def test_linear_forecast_matches_numpy_reference(spark, messy_shop, tmp_path):
    panel = (
        run_sql_definition(messy_shop, "numbered_demand")
        .to_pandas()
        .sort_values("date")
    )
    intercept, weights = fit_least_squares(panel[panel.weeks_back > 9])

    forecast = weekly_values(
        linear_recursive_forecast(spark, messy_shop, str(tmp_path))
    )

    assert set(forecast) == set(shops.SKUS)
    for sku, quantities in panel.groupby("sku_id").quantity:
        series = list(quantities)
        for _ in range(6):
            feature_vector = [
                series[-1],
                series[-2],
                series[-4],
                series[-8],
                np.mean(series[-4:]),
                np.mean(series[-8:]),
            ]
            series.append(max(intercept + weights @ feature_vector, 0))
        assert forecast[sku] == pytest.approx(series[-6:], rel=1e-8, abs=1e-9)
    saved_model = LinearDemandModel.load(spark, str(tmp_path / "linear_model.json"))
    assert [saved_model.intercept, *saved_model.weights.values()] == pytest.approx(
        [intercept, *weights]
    )


@pytest.mark.parametrize("weeks", [1, 4, 9])
def test_rank_deficient_linear_fit_returns_minimum_norm_solution(spark, weeks):
    training_df = features.build_weekly_features(
        make_demand_history(spark, A=[3] * weeks, B=[8] * weeks)
    )
    intercept, weights = fit_least_squares(training_df.toPandas())
    model = LinearDemandModel.fit(training_df)
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [intercept, *weights], abs=1e-9
    )


def test_linear_forecast_requires_ten_weeks_of_history(spark, tmp_path):
    input_dir = shops.write_inputs(
        tmp_path, sales_transactions=[shops.make_sale("A", 0), shops.make_sale("A", 8)]
    )
    with pytest.raises(
        InputError, match="at least 10 weeks of sales, but these span 9"
    ):
        linear_recursive_forecast(spark, input_dir)
