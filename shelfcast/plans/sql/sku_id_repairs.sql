-- uses: distinct_sales
WITH unlisted AS (
  SELECT sku_id, count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
  FROM distinct_sales ANTI JOIN sku_master USING (sku_id) GROUP BY 1
)
SELECT u.sku_id, m.sku_id AS master_sku_id, line_count, units, revenue
FROM unlisted u JOIN sku_master m ON upper(trim(u.sku_id, ' ')) = upper(trim(m.sku_id, ' '))
QUALIFY count(*) OVER (PARTITION BY u.sku_id) = 1
