-- uses: replayed_forecasts, moving_average_forecast
WITH misses AS (SELECT sku_id, origin, sum(actual - forecast) AS miss FROM replayed_forecasts GROUP BY 1, 2),
sorted AS (SELECT sku_id, count(*) AS n, list(miss ORDER BY miss) AS errors FROM misses GROUP BY 1),
totals AS (
  SELECT sku_id, coalesce(sum(forecast_units), 0) AS forecast_6w_units
  FROM sku_master LEFT JOIN moving_average_forecast USING (sku_id) GROUP BY 1
)
SELECT sku_id, forecast_6w_units, CAST(coalesce(n, 0) AS INT) AS origins,
       errors[(n + 9) // 10] AS low_error, errors[(9 * n + 9) // 10] AS high_error,
       if(n > 0, greatest(forecast_6w_units + low_error, 0), NULL) AS lower_units,
       if(n > 0, greatest(forecast_6w_units + high_error, 0), NULL) AS upper_units
FROM totals LEFT JOIN sorted USING (sku_id)
