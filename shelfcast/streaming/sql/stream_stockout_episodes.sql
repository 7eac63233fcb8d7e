-- uses: daily_stock
SELECT store_id, sku_id, min(day) AS out_from,
       if(max(day) < (SELECT max(day) FROM daily_stock), max(day) + 1, NULL) AS restocked_on,
       CAST(if(max(day) < (SELECT max(day) FROM daily_stock), count(*), NULL) AS INT) AS days_out,
       min(stock) AS lowest_stock
FROM (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id, sku_id ORDER BY day) AS INT) AS run
  FROM daily_stock WHERE stock <= 0
)
GROUP BY store_id, sku_id, run
