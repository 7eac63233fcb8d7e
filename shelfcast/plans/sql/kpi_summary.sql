-- uses: distinct_sales, risk_scores
SELECT * FROM (
  SELECT count(*) AS transactions, count(DISTINCT sku_id) AS skus, count(DISTINCT store_id) AS stores,
         count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM distinct_sales
), (
  SELECT count(*) FILTER (action = 'Reorder Now') AS stockout_risk_skus,
         count(*) FILTER (action = 'Markdown / Clear') AS markdown_skus,
         count(*) FILTER (action = 'Watch / Volatile') AS watch_skus,
         count(*) FILTER (action = 'Healthy') AS healthy_skus,
         coalesce(sum(sales_at_risk), 0) AS sales_at_risk, coalesce(sum(capital_locked), 0) AS capital_locked
  FROM risk_scores
)
