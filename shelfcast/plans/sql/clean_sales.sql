SELECT * REPLACE (coalesce(promo_id, 'NO_PROMO') AS promo_id)
FROM (SELECT DISTINCT * FROM sales_transactions)
