-- uses: category_sales, sales_days
WITH sold AS (
  SELECT category, strftime(sold_at, '%Y-%m') AS month, sum(total_value) AS amount
  FROM category_sales WHERE sold_at IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT category, month, CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS revenue
  FROM (FROM (SELECT DISTINCT category FROM sold), (SELECT DISTINCT strftime(day, '%Y-%m') AS month FROM sales_days))
  LEFT JOIN sold USING (category, month)
),
compared AS (
  SELECT *,
         CAST(sum(revenue) OVER (PARTITION BY category, month[1:4] ORDER BY month) AS DECIMAL(28, 2)) AS year_to_date,
         lag(revenue, 1) OVER w AS month_ago, lag(revenue, 12) OVER w AS year_ago
  FROM grid WINDOW w AS (PARTITION BY category ORDER BY month)
)
SELECT category, month, revenue, year_to_date,
       if(month_ago > 0, 100 * CAST(revenue - month_ago AS DOUBLE) / month_ago, NULL) AS month_growth_pct,
       if(year_ago > 0, 100 * CAST(revenue - year_ago AS DOUBLE) / year_ago, NULL) AS year_growth_pct
FROM compared
