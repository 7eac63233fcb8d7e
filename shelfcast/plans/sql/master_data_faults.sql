WITH findings(sku_id, fault) AS (
  SELECT sku_id, 'missing_category' FROM sku_master WHERE category IS NULL
  UNION ALL SELECT sku_id, 'missing_price' FROM sku_master WHERE (unit_price > 0 AND cost_price > 0) IS NOT TRUE
  UNION ALL SELECT sku_id, 'cost_above_price' FROM sku_master WHERE cost_price > unit_price
  UNION ALL SELECT sku_id, 'not_stocked' FROM sku_master ANTI JOIN inventory_snapshot USING (sku_id)
  UNION ALL SELECT sku_id, 'missing_stock' FROM inventory_snapshot WHERE stock_on_hand IS NULL
  UNION ALL SELECT sku_id, 'negative_stock' FROM inventory_snapshot WHERE stock_on_hand < 0
  UNION ALL SELECT sku_id, 'safety_above_reorder' FROM inventory_snapshot WHERE safety_stock > reorder_point
  UNION ALL SELECT sku_id, 'repeated_store' FROM inventory_snapshot
            QUALIFY count(store_id) OVER (PARTITION BY sku_id, store_id) > 1
)
SELECT sku_id, fault, count(*) AS row_count FROM findings WHERE sku_id IS NOT NULL GROUP BY ALL
