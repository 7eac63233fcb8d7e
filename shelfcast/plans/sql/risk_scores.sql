-- uses: inventory_position, numbered_demand, moving_average_forecast
WITH facts AS (
  SELECT stock.*, coalesce(demand, 0) AS avg_weekly_demand, coalesce(forecast, 0) AS forecast_6w_units,
         sku_name, category, coalesce(unit_price, 0) AS unit_price, coalesce(cost_price, 0) AS cost_price
  FROM inventory_position stock
  LEFT JOIN (SELECT sku_id, avg(quantity) AS demand FROM numbered_demand WHERE weeks_back <= 8 GROUP BY 1)
    USING (sku_id)
  LEFT JOIN (SELECT sku_id, sum(forecast_units) AS forecast FROM moving_average_forecast GROUP BY 1) USING (sku_id)
  LEFT JOIN sku_master USING (sku_id)
)
SELECT *,
       if(avg_weekly_demand = 0, 99, stock_on_hand / avg_weekly_demand) AS weeks_cover,
       least(greatest(1 - weeks_cover / 4, 0), 1) AS stockout_risk,
       if(forecast_6w_units = 0, 0, greatest(stock_on_hand / forecast_6w_units - 1, 0)) AS overstock_ratio,
       least(overstock_ratio / 2, 1) AS overstock_risk,
       CASE WHEN stockout_risk >= 0.5 THEN if(overstock_risk >= 0.5, 'Watch / Volatile', 'Reorder Now')
            ELSE if(overstock_risk >= 0.5, 'Markdown / Clear', 'Healthy') END AS action,
       stockout_risk * avg_weekly_demand * unit_price * 4 AS sales_at_risk,
       greatest(stock_on_hand - forecast_6w_units, 0) * cost_price AS capital_locked
FROM facts
