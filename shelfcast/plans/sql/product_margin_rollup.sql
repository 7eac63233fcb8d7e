-- uses: distinct_sales
WITH lines AS (
  SELECT coalesce(category, 'Unknown') AS c, coalesce(subcategory, 'Unknown') AS s, sku_id AS k, quantity, total_value,
         cost_price, quantity IS NOT NULL AND total_value IS NOT NULL AND cost_price IS NOT NULL AS costed
  FROM distinct_sales JOIN sku_master USING (sku_id)
)
SELECT CAST(3 - grouping(c) - grouping(s) - grouping(k) AS INT) AS depth,
       coalesce(c, 'All') AS category, coalesce(s, 'All') AS subcategory, coalesce(k, 'All') AS sku_id,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(-quantity) FILTER (quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(sum(total_value) FILTER (costed), 0) AS DECIMAL(28, 2)) AS costed_revenue,
       coalesce(sum(quantity * cost_price) FILTER (costed), 0) AS cost,
       cost / nullif(costed_revenue, 0) AS cost_ratio
FROM lines GROUP BY ROLLUP (c, s, k) HAVING count(*) > 0
