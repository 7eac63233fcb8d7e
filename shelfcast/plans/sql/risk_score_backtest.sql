-- uses: daily_stock, numbered_demand, replayed_forecasts
WITH chain AS (
  SELECT sku_id, day AS origin, sum(stock) AS stock,
         min(sum(stock)) OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 28 FOLLOWING) AS lowest
  FROM daily_stock GROUP BY sku_id, day
),
known AS (
  SELECT sku_id, date AS origin, coalesce(unit_price, 0) AS price,
         avg(quantity) OVER (PARTITION BY sku_id ORDER BY date ROWS 7 PRECEDING) AS demand
  FROM numbered_demand QUALIFY week_no > 7
),
ahead AS (
  SELECT sku_id, origin, sum(forecast) AS forecast, sum(actual) FILTER (horizon <= 4) AS four, sum(actual) AS six
  FROM replayed_forecasts GROUP BY 1, 2
),
scored AS (
  SELECT *, least(greatest(1 - if(demand = 0, 99, stock / demand) / 4, 0), 1) AS stockout,
         forecast > 0 AND stock >= 2 * forecast AS heavy
  FROM chain JOIN known USING (sku_id, origin) JOIN ahead USING (sku_id, origin)
)
SELECT origin,
       if(stockout >= 0.5, if(heavy, 'Watch / Volatile', 'Reorder Now'), if(heavy, 'Markdown / Clear', 'Healthy'))
         AS action,
       count(*) AS skus, sum(stockout * demand * price * 4) AS sales_at_risk,
       count(*) FILTER (lowest <= 0) AS ran_out_skus, count(*) FILTER (four > stock) AS short_skus,
       count(*) FILTER (stock > 0 AND stock >= 2 * six) AS overstocked_skus
FROM scored GROUP BY 1, 2
