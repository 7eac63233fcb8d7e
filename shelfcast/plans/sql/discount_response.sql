-- uses: weekly_demand, promo_week_features
WITH points AS (
  SELECT d.sku_id, coalesce(category, 'Unknown') AS category, max_discount_pct * promo_days / 7 AS x,
         quantity / nullif(avg(quantity) OVER w, 0) AS y
  FROM weekly_demand d JOIN promo_week_features p ON p.sku_id = d.sku_id AND p.week = d.date
  WINDOW w AS (PARTITION BY d.sku_id) QUALIFY sum(quantity) OVER w > 0
)
SELECT category, count(DISTINCT sku_id) AS skus, count(*) AS sku_weeks, avg(x) AS mean_discount_pct,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM points GROUP BY 1
