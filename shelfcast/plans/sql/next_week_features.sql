-- uses: numbered_demand
WITH padded AS (
  SELECT sku_id, max(date) + 7 AS forecast_week, unit_price, cost_price,
         list_resize(list(CAST(quantity AS DOUBLE) ORDER BY date DESC), 8, 0) AS latest
  FROM numbered_demand WHERE weeks_back <= 8 GROUP BY sku_id, unit_price, cost_price
)
SELECT sku_id, forecast_week, latest[1] AS lag_1, latest[2] AS lag_2, latest[4] AS lag_4, latest[8] AS lag_8,
       list_avg(latest[1:4]) AS roll_mean_4, list_avg(latest) AS roll_mean_8, list_stddev_pop(latest) AS roll_std_8,
       CAST(month(forecast_week) AS INT) AS month, CAST(week(forecast_week) AS INT) AS weekofyear,
       unit_price, cost_price
FROM padded
