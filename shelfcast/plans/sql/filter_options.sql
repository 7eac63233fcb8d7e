-- uses: risk_views, category_forecast
WITH filters AS (
  SELECT category_filter, row_number() OVER (ORDER BY category_filter <> 'All', category_filter) AS filter_position
  FROM (SELECT category_filter FROM risk_views UNION SELECT 'All')
),
options AS (
  SELECT *, row_number() OVER (PARTITION BY category_filter ORDER BY sku_id) AS sku_position
  FROM (SELECT DISTINCT category_filter, sku_id FROM category_forecast) QUALIFY sku_position <= 500
)
SELECT category_filter, CAST(filter_position AS INT) AS filter_position,
       CAST(coalesce(sku_position, 0) AS INT) AS sku_position, sku_id
FROM filters LEFT JOIN options USING (category_filter)
