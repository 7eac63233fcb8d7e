-- uses: risk_views
SELECT category_filter, CAST(row_number() OVER urgency AS INT) AS priority, sku_id, sku_name, category, stock_on_hand,
       avg_weekly_demand, weeks_cover, stockout_risk, overstock_risk, action, sales_at_risk, capital_locked
FROM risk_views
WINDOW urgency AS (PARTITION BY category_filter ORDER BY stockout_risk DESC, overstock_risk DESC, sku_id)
QUALIFY priority <= 100
