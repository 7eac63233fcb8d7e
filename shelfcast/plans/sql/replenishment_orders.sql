-- uses: risk_scores, moving_average_forecast
WITH lead_time AS (
  SELECT sku_id, list_sum(list(forecast_units ORDER BY forecast_week)[1:2]) AS lead_time_units
  FROM moving_average_forecast GROUP BY 1
)
SELECT sku_id, stock_on_hand, safety_stock, forecast_6w_units,
       CAST(greatest(ceil(forecast_6w_units + safety_stock - greatest(stock_on_hand, 0)), 0) AS BIGINT) AS order_units,
       order_units * cost_price AS order_cost, lead_time_units,
       greatest(lead_time_units - greatest(stock_on_hand, 0), 0) AS short_before_delivery
FROM risk_scores JOIN lead_time USING (sku_id) WHERE action = 'Reorder Now'
