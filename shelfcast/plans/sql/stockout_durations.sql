-- uses: stream_stockout_episodes, daily_stock
WITH lengths AS (
  SELECT coalesce(category, 'Unknown') AS category,
         CAST(coalesce(days_out, (SELECT max(day) FROM daily_stock) - out_from) AS INT) AS days_out,
         count(restocked_on) AS restocked, count(*) - count(restocked_on) AS still_open
  FROM stream_stockout_episodes LEFT JOIN sku_master USING (sku_id) GROUP BY 1, 2
)
SELECT *, product(1 - restocked / at_risk) OVER (PARTITION BY category ORDER BY days_out) AS share_still_out
FROM (
  SELECT *, CAST(sum(restocked + still_open) OVER (PARTITION BY category ORDER BY days_out DESC) AS BIGINT) AS at_risk
  FROM lengths
)
