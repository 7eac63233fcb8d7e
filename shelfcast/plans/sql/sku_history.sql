WITH sold AS (
  SELECT sku_id, CAST(date_trunc('week', sold_at) AS DATE) + 6 AS week, sum(quantity) AS units
  FROM sales_transactions WHERE sold_at IS NOT NULL AND total_value IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL
),
weeks AS (
  SELECT sku_id, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM sold GROUP BY sku_id
)
SELECT sku_id, week, CAST(coalesce(units, 0) AS BIGINT) AS units FROM weeks LEFT JOIN sold USING (sku_id, week)
