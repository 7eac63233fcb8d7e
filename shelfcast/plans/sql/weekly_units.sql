-- uses: distinct_sales
SELECT sku_id, sale_week AS date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM distinct_sales WHERE sku_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1, 2
