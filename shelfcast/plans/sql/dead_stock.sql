-- uses: risk_scores
WITH last_sales AS (
  SELECT sku_id, CAST(max(sold_at) AS DATE) AS last_sale_date FROM sales_transactions WHERE quantity > 0 GROUP BY 1
)
SELECT sku_id, category, sku_id IN (SELECT sku_id FROM sku_master) AS in_master, stock_on_hand, action, capital_locked,
       last_sale_date,
       CAST((SELECT CAST(max(sold_at) AS DATE) FROM sales_transactions) - last_sale_date AS INT) AS idle_days
FROM risk_scores LEFT JOIN last_sales USING (sku_id) WHERE stock_on_hand > 0 AND forecast_6w_units = 0
