-- uses: numbered_demand
WITH misses AS (SELECT *, quantity - greatest(roll_mean_4, 0) AS miss FROM numbered_demand WHERE weeks_back <= 9)
SELECT sku_id, CAST(sum(quantity) AS BIGINT) AS actual_units, sum(greatest(roll_mean_4, 0)) AS forecast_units,
       count(*) * sum(miss) / nullif(sum(abs(miss)), 0) AS tracking_signal,
       if(sum(miss) > 0, count(*) FILTER (miss >= 1), count(*) FILTER (miss <= -1)) AS missed_weeks,
       if(tracking_signal > 0, 'under_forecast', 'over_forecast') AS direction
FROM misses GROUP BY sku_id
HAVING abs(tracking_signal) > 6 AND missed_weeks > 4 AND abs(sum(miss)) >= 0.05 * forecast_units
