-- uses: numbered_demand
WITH RECURSIVE steps AS (
  SELECT sku_id, 0 AS step, max(date) AS forecast_week, list(CAST(quantity AS DOUBLE) ORDER BY date DESC) AS latest
  FROM numbered_demand WHERE weeks_back <= 4 GROUP BY sku_id
  UNION ALL
  SELECT sku_id, step + 1, forecast_week + 7, list_prepend(greatest(list_avg(latest[1:4]), 0), latest)
  FROM steps WHERE step < 6
)
SELECT sku_id, forecast_week, latest[1] AS forecast_units, sku_name, category, unit_price, cost_price
FROM steps JOIN sku_master USING (sku_id) WHERE step > 0
