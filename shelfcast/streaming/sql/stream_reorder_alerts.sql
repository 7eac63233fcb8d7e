-- uses: numbered_demand
WITH demand AS (
  SELECT sku_id, max(date) AS as_of_week, sum(quantity) / 8 AS avg_weekly_demand
  FROM numbered_demand WHERE weeks_back <= 8 GROUP BY 1
),
stock AS (
  SELECT sku_id, CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand FROM inventory_snapshot GROUP BY 1
)
SELECT sku_id, as_of_week, stock_on_hand, avg_weekly_demand,
       if(avg_weekly_demand = 0, 99, stock_on_hand / avg_weekly_demand) AS weeks_cover,
       least(1 - weeks_cover / 4, 1) AS stockout_risk
FROM demand JOIN stock USING (sku_id) WHERE stockout_risk >= 0.5
