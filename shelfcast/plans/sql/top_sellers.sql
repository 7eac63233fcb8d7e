-- uses: sku_forecast_routing
SELECT sku_id, units, CAST(sales_rank AS INT) AS sales_rank FROM sku_forecast_routing WHERE sales_rank <= 10
