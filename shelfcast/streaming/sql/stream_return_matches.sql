-- uses: traced_returns
SELECT receipt_id, customer_id, sku_id, sold_at AS returned_at, -quantity AS returned_units, status,
       purchase_receipt_id, purchased_at
FROM traced_returns
