-- uses: distinct_sales
WITH ranked AS (
  SELECT sku_id, units, row_number() OVER (ORDER BY units DESC, sku_id) AS sales_rank
  FROM (SELECT sku_id, coalesce(sum(quantity), 0) AS units FROM distinct_sales WHERE sku_id IS NOT NULL GROUP BY 1)
)
SELECT coalesce(r.sku_id, m.sku_id) AS sku_id, CAST(coalesce(units, 0) AS BIGINT) AS units, sales_rank,
       CASE WHEN m.sku_id IS NULL THEN 'none' WHEN sales_rank <= 100 THEN 'forest' ELSE 'moving_average' END AS method
FROM ranked r FULL JOIN sku_master m ON r.sku_id = m.sku_id
