-- uses: distinct_sales, risk_scores
WITH RECURSIVE sold AS (
  SELECT sku_id, sale_week AS date, sum(quantity) AS units FROM distinct_sales
  WHERE sku_id IS NOT NULL
    AND CAST(posted_at AS DATE) <= (SELECT CAST(max(posted_at) AS DATE) - 7 FROM sales_transactions)
  GROUP BY ALL
),
weeks AS (
  SELECT CAST(unnest(generate_series(greatest(min(date), max(date) - 49), max(date), INTERVAL 7 DAY)) AS DATE) AS date
  FROM sold
),
steps AS (
  SELECT sku_id, 0 AS step, list(CAST(coalesce(units, 0) AS DOUBLE) ORDER BY date DESC) AS latest
  FROM (FROM sku_master, weeks) LEFT JOIN sold USING (sku_id, date) GROUP BY 1
  UNION ALL
  SELECT sku_id, step + 1, list_prepend(greatest(list_avg(latest[1:4]), 0), latest) FROM steps WHERE step < 6
),
earlier AS (
  SELECT sku_id, least(greatest(1 - stock_on_hand / nullif(list_avg(latest[7:]), 0) / 4, 0), 1) AS short,
         least(greatest(stock_on_hand / nullif(list_sum(latest[1:6]), 0) - 1, 0) / 2, 1) AS heavy
  FROM risk_scores LEFT JOIN (FROM steps WHERE step = 6) USING (sku_id)
)
SELECT sku_id,
       CASE WHEN short >= 0.5 THEN if(heavy >= 0.5, 'Watch / Volatile', 'Reorder Now')
            ELSE if(heavy >= 0.5, 'Markdown / Clear', 'Healthy') END AS old_action,
       action AS new_action, short AS old_stockout_risk, stockout_risk AS new_stockout_risk,
       heavy AS old_overstock_risk, overstock_risk AS new_overstock_risk
FROM earlier JOIN risk_scores USING (sku_id) WHERE old_action <> action
