-- uses: daily_stock_sales, weekly_demand
WITH days AS (
  SELECT *, CAST(date_trunc('week', day) AS DATE) + 6 AS date, stock <= 0 AND demand = 0 AS is_out
  FROM daily_stock_sales
),
rated AS (
  SELECT *, sum(demand) OVER pair / greatest(count(*) FILTER (NOT is_out) OVER pair, 56) AS rate
  FROM days JOIN weekly_demand USING (sku_id, date) WINDOW pair AS (PARTITION BY store_id, sku_id)
)
SELECT sku_id, date AS week, count(*) AS out_store_days, quantity AS sold_units, sum(rate) AS lost_units,
       quantity + lost_units AS corrected_units, lost_units * coalesce(unit_price, 0) AS lost_revenue
FROM rated WHERE is_out GROUP BY sku_id, date, quantity, unit_price
