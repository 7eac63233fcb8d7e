-- 1.6448536269514722 is the 95% quantile of the standard normal distribution.
-- uses: inventory_position, numbered_demand, moving_average_forecast
WITH errors AS (
  SELECT sku_id, sqrt(avg(pow(quantity - greatest(roll_mean_4, 0), 2))) AS rmse
  FROM numbered_demand WHERE week_no > 4 AND weeks_back <= 26 GROUP BY 1
),
lead_time AS (
  SELECT sku_id, list_sum(list(forecast_units ORDER BY forecast_week)[1:2]) AS units
  FROM moving_average_forecast GROUP BY 1
)
SELECT p.*, coalesce(rmse, 0) AS forecast_rmse,
       CAST(ceil(1.6448536269514722 * sqrt(2) * forecast_rmse) AS BIGINT) AS target_safety_stock,
       CAST(ceil(coalesce(units, 0)) AS BIGINT) + target_safety_stock AS target_reorder_point
FROM inventory_position p JOIN sku_master USING (sku_id)
LEFT JOIN errors USING (sku_id) LEFT JOIN lead_time USING (sku_id)
