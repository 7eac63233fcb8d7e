-- The Sundays of the demand table, numbered from both ends.
-- uses: distinct_sales
SELECT date, row_number() OVER (ORDER BY date) AS week_no, row_number() OVER (ORDER BY date DESC) AS weeks_back
FROM (
  SELECT CAST(unnest(generate_series(min(sale_week), max(sale_week), INTERVAL 7 DAY)) AS DATE) AS date
  FROM distinct_sales WHERE sku_id IS NOT NULL
)
