-- uses: distinct_sales, promo_coverage
SELECT s.promo_id,
       CASE WHEN p.promo_id IS NULL THEN 'unknown_promo' WHEN sold_at IS NULL THEN 'undated'
            WHEN (CAST(sold_at AS DATE) BETWEEN p.start_date AND p.end_date) IS NOT TRUE THEN 'outside_dates'
            WHEN m.sku_id IS NULL THEN 'unknown_sku'
            WHEN c.sku_id IS NULL THEN 'wrong_target' ELSE 'valid' END AS verdict,
       count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
FROM distinct_sales s
LEFT JOIN promotions p ON p.promo_id = s.promo_id
LEFT JOIN sku_master m ON m.sku_id = s.sku_id
LEFT JOIN promo_coverage c ON c.promo_id = s.promo_id AND c.sku_id = s.sku_id
WHERE s.promo_id <> 'NO_PROMO' GROUP BY 1, 2
