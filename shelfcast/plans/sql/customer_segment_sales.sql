-- uses: distinct_sales
WITH lines AS (
  SELECT s.*, CAST(year(sold_at) AS INT) AS year,
         if(customer_id IS NULL, 'Anonymous', coalesce(c.segment, 'Unknown')) AS segment,
         count(DISTINCT CAST(sold_at AS DATE)) OVER (PARTITION BY customer_id, year(sold_at)) AS visit_days
  FROM distinct_sales s LEFT JOIN customer_master c ON cust_id = customer_id WHERE sold_at IS NOT NULL
)
SELECT year, segment, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (visit_days > 1) AS repeat_customers, count(DISTINCT receipt_id) AS receipts,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(sum(total_value) FILTER (promo_id <> 'NO_PROMO'), 0) AS DECIMAL(28, 2)) AS promo_revenue
FROM lines GROUP BY 1, 2
