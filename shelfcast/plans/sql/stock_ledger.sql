-- uses: daily_stock
SELECT store_id, sku_id, min(day) AS valid_from, max(day) AS valid_to, stock AS stock_on_hand
FROM (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id, sku_id, stock ORDER BY day) AS INT) AS run
  FROM daily_stock
)
GROUP BY store_id, sku_id, stock, run
