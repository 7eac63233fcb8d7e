-- uses: risk_scores
WITH impacts AS (
  SELECT sku_id, action,
         greatest(CASE action WHEN 'Reorder Now' THEN sales_at_risk WHEN 'Markdown / Clear' THEN capital_locked
                  ELSE sales_at_risk + capital_locked END, 0) AS impact
  FROM risk_scores WHERE action <> 'Healthy'
)
SELECT *, row_number() OVER w AS impact_rank,
       sum(impact) OVER w / nullif(sum(impact) OVER (PARTITION BY action), 0) AS cumulative_share
FROM impacts WINDOW w AS (PARTITION BY action ORDER BY impact DESC, sku_id)
