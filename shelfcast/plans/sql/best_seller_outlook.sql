-- uses: sku_forecast_routing, numbered_demand, moving_average_forecast
SELECT * FROM (
  SELECT sku_id, date AS week, 'Actual' AS series, CAST(quantity AS DOUBLE) AS units
  FROM numbered_demand WHERE weeks_back <= 20
  UNION ALL
  SELECT sku_id, forecast_week, 'Forecast', forecast_units FROM moving_average_forecast
)
WHERE sku_id = (SELECT arg_min(sku_id, sales_rank) FROM sku_forecast_routing WHERE method <> 'none')
