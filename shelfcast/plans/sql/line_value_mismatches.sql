-- uses: distinct_sales
SELECT sold_at, receipt_id, store_id, sku_id, quantity, unit_price, discount_pct, total_value,
       quantity * unit_price * (1 - coalesce(discount_pct, 0) / 100) AS expected_value,
       CAST(total_value AS DOUBLE) - expected_value AS difference
FROM distinct_sales WHERE abs(difference) > 0.01
