-- uses: distinct_sales
WITH lines AS (
  SELECT *, lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) AS previous,
         coalesce(sold_at >= previous + INTERVAL 30 MINUTE, true) AS opens
  FROM distinct_sales WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
)
SELECT customer_id, CAST(trip_no AS INT) AS trip_no, min(sold_at) AS started_at, max(sold_at) AS ended_at,
       count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue,
       count(DISTINCT receipt_id) > 1 AS several_receipts, count(DISTINCT store_id) > 1 AS several_stores,
       CAST(min(sold_at::DATE - previous::DATE) FILTER (opens) AS INT) AS days_since_previous
FROM (SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY sold_at) AS trip_no FROM lines)
GROUP BY customer_id, trip_no
