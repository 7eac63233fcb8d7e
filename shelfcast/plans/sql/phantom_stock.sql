-- uses: daily_stock_sales
WITH days AS (
  SELECT *, max(day) FILTER (demand > 0) OVER (PARTITION BY store_id, sku_id) AS last_sale FROM daily_stock_sales
),
pairs AS (
  SELECT store_id, sku_id, last_sale, arg_max(stock, day) AS stock_on_hand,
         count(*) FILTER (demand > 0) AS selling_days,
         count(*) FILTER (stock > 0 OR demand > 0) AS available_days,
         count(*) FILTER (stock > 0 AND day > last_sale) AS silent_days
  FROM days WHERE last_sale IS NOT NULL GROUP BY store_id, sku_id, last_sale
)
SELECT *, pow(1 - silent_days / available_days, selling_days) AS chance
FROM pairs WHERE stock_on_hand > 0 AND chance < 0.0001
