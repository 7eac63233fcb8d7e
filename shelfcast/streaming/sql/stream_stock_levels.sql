SELECT store_id, sku_id, stock_date, entry_id, stock_on_hand
FROM (FROM stock_history WHERE COLUMNS(*) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY stock_date DESC, entry_id DESC) = 1
