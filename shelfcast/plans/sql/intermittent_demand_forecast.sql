-- Smoothing is a weighted mean: each later sale shrinks a sale's weight to nine tenths.
-- uses: numbered_demand
WITH sales AS (
  SELECT sku_id, quantity, week_no - lag(week_no, 1, 0) OVER w AS gap,
         if(row_number() OVER w = 1, 1, 0.1)
           * pow(0.9, count(*) OVER (PARTITION BY sku_id) - row_number() OVER w) AS weight
  FROM numbered_demand WHERE quantity > 0 WINDOW w AS (PARTITION BY sku_id ORDER BY week_no)
)
SELECT sku_id, CAST(count(quantity) AS INT) AS demand_weeks, sum(weight * quantity) AS demand_size,
       sum(weight * gap) AS demand_interval, coalesce(6 * demand_size / demand_interval, 0) AS forecast_6w_units
FROM sku_master LEFT JOIN sales USING (sku_id) GROUP BY 1
