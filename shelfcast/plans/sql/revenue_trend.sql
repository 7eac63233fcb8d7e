WITH sold AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(total_value) AS revenue
  FROM sales_transactions WHERE sold_at IS NOT NULL AND total_value IS NOT NULL GROUP BY 1
),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sold)
SELECT last_day(month) AS month_end, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue
FROM months LEFT JOIN sold USING (month)
