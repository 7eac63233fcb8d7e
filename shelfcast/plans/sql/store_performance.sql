-- uses: distinct_sales
WITH trade AS (
  SELECT store_id, city, coalesce(store_type, 'Unknown') AS store_type,
         count(DISTINCT receipt_id) AS receipts, count(DISTINCT customer_id) AS customers,
         count(DISTINCT CAST(sold_at AS DATE)) AS trading_days, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
  FROM store_master LEFT JOIN distinct_sales USING (store_id) GROUP BY 1, 2, 3
)
SELECT *, CAST(revenue AS DOUBLE) / nullif(receipts, 0) AS revenue_per_receipt,
       CAST(rank() OVER (PARTITION BY store_type ORDER BY revenue DESC) AS INT) AS rank_in_type
FROM trade
