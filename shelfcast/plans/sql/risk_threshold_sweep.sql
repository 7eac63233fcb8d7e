-- uses: risk_scores
WITH policies AS (FROM unnest([2, 4, 6, 8]) a(target_weeks), unnest([0.25, 0.5, 0.75]::DOUBLE[]) b(threshold)),
rescored AS (
  SELECT *, least(greatest(1 - weeks_cover / target_weeks, 0), 1) AS stockout,
         stockout >= threshold AS short, overstock_risk >= threshold AS heavy
  FROM policies LEFT JOIN risk_scores ON true
)
SELECT target_weeks, threshold,
       count(sku_id) FILTER (short AND NOT heavy) AS stockout_risk_skus,
       count(sku_id) FILTER (heavy AND NOT short) AS markdown_skus,
       count(sku_id) FILTER (short AND heavy) AS watch_skus,
       count(sku_id) FILTER (NOT short AND NOT heavy) AS healthy_skus,
       coalesce(sum(stockout * avg_weekly_demand * unit_price * target_weeks), 0) AS sales_at_risk
FROM rescored GROUP BY 1, 2
