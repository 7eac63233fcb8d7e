-- uses: numbered_demand
WITH moments AS (
  SELECT sku_id, count(*) AS n, max(weeks_back) AS span, sum(quantity) AS s,
         sum(CAST(quantity AS HUGEINT) * quantity) AS q
  FROM numbered_demand WHERE quantity > 0 GROUP BY 1
)
SELECT sku_id, CAST(coalesce(n, 0) AS INT) AS demand_weeks, span / n AS mean_interval,
       (n * q - s * s) / (s * s) AS cv_squared,
       CASE WHEN n IS NULL THEN 'no_demand'
            WHEN 25 * span >= 33 * n THEN if(100 * n * q >= 149 * s * s, 'lumpy', 'intermittent')
            ELSE if(100 * n * q >= 149 * s * s, 'erratic', 'smooth') END AS pattern
FROM sku_master LEFT JOIN moments USING (sku_id)
