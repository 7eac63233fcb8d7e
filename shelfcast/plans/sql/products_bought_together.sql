WITH items AS (
  SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
  FROM (SELECT DISTINCT receipt_id, sku_id FROM sales_transactions WHERE quantity > 0) WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT receipt_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets HAVING count(*) >= 3
