-- uses: distinct_sales, weekly_demand
WITH loads AS (
  SELECT sku_id, sale_week AS date,
         2 - ((SELECT CAST(max(posted_at) AS DATE) FROM sales_transactions) - CAST(max(posted_at) AS DATE)) // 7 AS load
  FROM distinct_sales GROUP BY 1, 2
)
SELECT sku_id, date, quantity, lag_1, lag_2, lag_4, lag_8, roll_mean_4, roll_mean_8, roll_std_8,
       CAST(greatest(load, 0) AS INT) AS last_load
FROM weekly_demand LEFT JOIN loads USING (sku_id, date)
