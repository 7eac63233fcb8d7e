-- uses: distinct_sales, demand_calendar, moving_average_forecast
WITH recent AS (
  SELECT sku_id, coalesce(store_id, 'Unknown') AS store, sum(quantity) AS units
  FROM distinct_sales JOIN demand_calendar ON date = sale_week WHERE weeks_back <= 8 GROUP BY 1, 2 HAVING units > 0
),
totals AS (SELECT sku_id, sum(forecast_units) AS forecast FROM moving_average_forecast GROUP BY 1)
SELECT sku_id, coalesce(store, 'Unknown') AS store_id, CAST(coalesce(units, 0) AS BIGINT) AS recent_units,
       coalesce(units / sum(units) OVER (PARTITION BY sku_id), 1) AS share, share * forecast AS forecast_6w_units
FROM totals LEFT JOIN recent USING (sku_id) WHERE units > 0 OR forecast > 0
