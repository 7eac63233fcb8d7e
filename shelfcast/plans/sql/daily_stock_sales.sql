-- Every tracked day with its net sales, and with its demand, which leaves the returns out.
-- uses: daily_stock, distinct_sales
SELECT d.*, coalesce(sold, 0) AS sold, coalesce(demand, 0) AS demand
FROM daily_stock d LEFT JOIN (
  SELECT store_id, sku_id, CAST(sold_at AS DATE) AS day, sum(quantity) AS sold,
         sum(quantity) FILTER (quantity > 0) AS demand
  FROM distinct_sales GROUP BY ALL
) USING (store_id, sku_id, day)
