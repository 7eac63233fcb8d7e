-- uses: replayed_forecasts
SELECT origin, horizon, CAST(sum(actual) AS BIGINT) AS actual_units, sum(forecast) AS forecast_units,
       100 * sum(abs(actual - forecast)) / greatest(sum(abs(actual)), 1) AS model_wape,
       100 * sum(abs(actual - baseline)) / greatest(sum(abs(actual)), 1) AS baseline_wape,
       avg(abs(actual - forecast)) AS model_mae, sqrt(avg(pow(actual - forecast, 2))) AS model_rmse
FROM replayed_forecasts GROUP BY 1, 2
