-- uses: distinct_sales
SELECT strftime(sold_at, '%Y-%m') AS month, CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
FROM distinct_sales WHERE sold_at IS NOT NULL GROUP BY 1
