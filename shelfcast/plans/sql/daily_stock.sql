-- The stock of every store and product on every day on which it is tracked.
WITH closing AS (
  SELECT store_id, sku_id, stock_date, arg_max(stock_on_hand, entry_id) AS stock
  FROM stock_history WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
tracked AS (
  SELECT store_id, sku_id,
         CAST(unnest(generate_series(min(stock_date), (SELECT max(stock_date) FROM closing), INTERVAL 1 DAY)) AS DATE)
           AS stock_date
  FROM closing GROUP BY store_id, sku_id
)
SELECT store_id, sku_id, stock_date AS day,
       last_value(stock IGNORE NULLS) OVER (PARTITION BY store_id, sku_id ORDER BY stock_date) AS stock
FROM tracked LEFT JOIN closing USING (store_id, sku_id, stock_date)
