-- Every distinct return with the customer's latest purchase of the product in the 90 days up to it.
SELECT r.* EXCLUDE (line), p.receipt_id AS purchase_receipt_id, p.sold_at AS purchased_at,
       CASE WHEN r.sold_at IS NULL OR r.customer_id IS NULL OR r.sku_id IS NULL THEN 'untraceable'
            WHEN p.sold_at IS NULL THEN 'unmatched' ELSE 'matched' END AS status
FROM (SELECT *, row_number() OVER () AS line FROM (SELECT DISTINCT * FROM sales_transactions WHERE quantity < 0)) r
LEFT JOIN (FROM sales_transactions WHERE quantity > 0) p
  ON p.customer_id = r.customer_id AND p.sku_id = r.sku_id
 AND p.sold_at BETWEEN r.sold_at - INTERVAL 90 DAY AND r.sold_at
QUALIFY row_number() OVER (PARTITION BY r.line ORDER BY p.sold_at DESC, p.receipt_id DESC NULLS LAST) = 1
