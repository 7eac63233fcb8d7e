-- uses: moving_average_forecast
WITH balances AS (
  SELECT sku_id, forecast_week, forecast_units,
         stock - coalesce(sum(forecast_units) OVER (
           PARTITION BY sku_id ORDER BY forecast_week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance
  FROM moving_average_forecast
  JOIN (SELECT sku_id, greatest(sum(stock_on_hand), 0) AS stock FROM inventory_snapshot GROUP BY 1) USING (sku_id)
)
SELECT sku_id, forecast_week, forecast_units, greatest(balance, 0) AS opening_stock,
       greatest(balance - forecast_units, 0) AS closing_stock,
       greatest(forecast_units - opening_stock, 0) AS unmet_units,
       balance >= 0 AND forecast_units > balance AS first_short_week
FROM balances
