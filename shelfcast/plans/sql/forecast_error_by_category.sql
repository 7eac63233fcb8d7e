-- uses: numbered_demand, sku_forecast_routing
WITH holdout AS (SELECT *, greatest(roll_mean_4, 0) - quantity AS excess FROM numbered_demand WHERE weeks_back <= 9)
SELECT coalesce(category, 'Unknown') AS category, method = 'forest' AS best_seller, count(DISTINCT sku_id) AS skus,
       CAST(sum(quantity) AS BIGINT) AS actual_units,
       sum(greatest(excess, 0)) AS over_units, sum(greatest(-excess, 0)) AS under_units,
       100 * sum(abs(excess)) / greatest(sum(abs(quantity)), 1) AS model_wape,
       100 * sum(abs(quantity - lag_4)) / greatest(sum(abs(quantity)), 1) AS baseline_wape
FROM holdout JOIN sku_forecast_routing USING (sku_id) GROUP BY 1, 2
