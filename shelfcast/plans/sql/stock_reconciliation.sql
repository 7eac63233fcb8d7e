-- uses: daily_stock_sales
WITH moves AS (
  SELECT *, stock - lag(stock) OVER (PARTITION BY store_id, sku_id ORDER BY day) AS change
  FROM daily_stock_sales QUALIFY change IS NOT NULL
)
SELECT store_id, strftime(day, '%Y-%m') AS month, CAST(sum(sold) AS BIGINT) AS sold_units,
       CAST(sum(greatest(change + sold, 0)) AS BIGINT) AS received_units,
       CAST(sum(greatest(-change - sold, 0)) AS BIGINT) AS missing_units,
       sum(greatest(-change - sold, 0) * coalesce(cost_price, 0)) AS missing_cost,
       CAST(sum(change) AS BIGINT) AS stock_change
FROM moves LEFT JOIN sku_master USING (sku_id) GROUP BY 1, 2
