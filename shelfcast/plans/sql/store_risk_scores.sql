-- uses: distinct_sales, demand_calendar
WITH RECURSIVE position AS (
  SELECT store_id, sku_id, CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand
  FROM inventory_snapshot WHERE store_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2
),
sold AS (
  SELECT store_id, sku_id, sale_week AS date, sum(quantity) AS units
  FROM distinct_sales SEMI JOIN sku_master USING (sku_id) GROUP BY ALL
),
steps AS (
  SELECT store_id, sku_id, 0 AS step, list(CAST(coalesce(units, 0) AS DOUBLE) ORDER BY date DESC) AS latest
  FROM (FROM position, demand_calendar WHERE weeks_back <= 8)
  LEFT JOIN sold USING (store_id, sku_id, date) GROUP BY 1, 2
  UNION ALL
  SELECT store_id, sku_id, step + 1, list_prepend(greatest(list_avg(latest[1:4]), 0), latest) FROM steps WHERE step < 6
),
facts AS (
  SELECT position.*, coalesce(list_avg(latest[7:]), 0) AS avg_weekly_demand,
         coalesce(list_sum(latest[1:6]), 0) AS forecast_6w_units
  FROM position LEFT JOIN (FROM steps WHERE step = 6) USING (store_id, sku_id)
)
SELECT facts.*,
       if(avg_weekly_demand = 0, 99, stock_on_hand / avg_weekly_demand) AS weeks_cover,
       least(greatest(1 - weeks_cover / 4, 0), 1) AS stockout_risk,
       if(forecast_6w_units = 0, 0, greatest(stock_on_hand / forecast_6w_units - 1, 0)) AS overstock_ratio,
       least(overstock_ratio / 2, 1) AS overstock_risk,
       CASE WHEN stockout_risk >= 0.5 THEN if(overstock_risk >= 0.5, 'Watch / Volatile', 'Reorder Now')
            ELSE if(overstock_risk >= 0.5, 'Markdown / Clear', 'Healthy') END AS action,
       stockout_risk * avg_weekly_demand * coalesce(unit_price, 0) * 4 AS sales_at_risk,
       greatest(stock_on_hand - forecast_6w_units, 0) * coalesce(cost_price, 0) AS capital_locked
FROM facts LEFT JOIN sku_master USING (sku_id)
