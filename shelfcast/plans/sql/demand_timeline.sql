-- uses: sku_history, moving_average_forecast
SELECT sku_id, 'Actual' AS series, week, CAST(units AS DOUBLE) AS units FROM sku_history JOIN sku_master USING (sku_id)
UNION ALL
SELECT sku_id, 'Forecast', forecast_week, forecast_units FROM moving_average_forecast
