SELECT sku_id, CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand,
       CAST(coalesce(sum(reorder_point), 0) AS BIGINT) AS reorder_point,
       CAST(coalesce(sum(safety_stock), 0) AS BIGINT) AS safety_stock
FROM inventory_snapshot WHERE sku_id IS NOT NULL GROUP BY sku_id
