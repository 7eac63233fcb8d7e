-- uses: risk_views, moving_average_forecast
SELECT 'All' AS category_filter, * FROM moving_average_forecast
UNION ALL
SELECT category_filter, f.* FROM moving_average_forecast f JOIN risk_views USING (sku_id) WHERE category_filter <> 'All'
