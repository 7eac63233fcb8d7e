WITH firsts AS (SELECT DISTINCT * FROM sales_transactions),
placed AS (
  SELECT 'repeat' AS bucket, quantity, total_value FROM (FROM sales_transactions EXCEPT ALL FROM firsts)
  UNION ALL
  SELECT CASE WHEN sold_at IS NULL THEN 'no_date' WHEN sku_id IS NULL THEN 'no_sku'
              WHEN sku_id NOT IN (SELECT sku_id FROM sku_master) THEN 'unknown_sku' ELSE 'in_demand_table' END,
         quantity, total_value
  FROM firsts
)
SELECT b.bucket, count(placed.bucket) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
FROM unnest(['repeat', 'no_date', 'no_sku', 'unknown_sku', 'in_demand_table']) b(bucket)
LEFT JOIN placed ON placed.bucket = b.bucket GROUP BY 1
