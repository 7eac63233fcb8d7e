WITH uses(source_table, key_column, key_value) AS (
  SELECT 'sales_transactions', unnest(['sku_id', 'store_id', 'customer_id', 'promo_id']),
         unnest([sku_id, store_id, customer_id, nullif(promo_id, 'NO_PROMO')])
  FROM sales_transactions
  UNION ALL
  SELECT 'inventory_snapshot', unnest(['sku_id', 'store_id']), unnest([sku_id, store_id]) FROM inventory_snapshot
),
known(key_column, key_value) AS (
  SELECT 'sku_id', sku_id FROM sku_master UNION ALL SELECT 'store_id', store_id FROM store_master
  UNION ALL SELECT 'customer_id', cust_id FROM customer_master UNION ALL SELECT 'promo_id', promo_id FROM promotions
)
SELECT source_table, key_column, key_value, count(*) AS row_count
FROM uses ANTI JOIN known USING (key_column, key_value) WHERE key_value IS NOT NULL GROUP BY ALL
