WITH position AS (
  SELECT store_id, sku_id, CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand,
         CAST(coalesce(sum(reorder_point), 0) AS BIGINT) AS reorder_point,
         CAST(coalesce(sum(safety_stock), 0) AS BIGINT) AS safety_stock
  FROM inventory_snapshot WHERE store_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN stock_on_hand <= 0 THEN 'out_of_stock' WHEN stock_on_hand < safety_stock THEN 'below_safety'
               WHEN stock_on_hand <= reorder_point THEN 'at_reorder_point' END AS status,
       greatest(reorder_point - stock_on_hand, safety_stock - stock_on_hand, 0) AS shortfall_units
FROM position WHERE status IS NOT NULL
