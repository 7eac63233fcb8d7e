-- The distinct sales lines with their product's category.
-- uses: distinct_sales
SELECT s.*, coalesce(m.category, 'Unknown') AS category FROM distinct_sales s LEFT JOIN sku_master m USING (sku_id)
