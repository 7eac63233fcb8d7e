-- uses: distinct_sales
WITH revenues AS (
  SELECT sku_id, CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
  FROM sku_master LEFT JOIN distinct_sales USING (sku_id) GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER w AS revenue_rank, sum(greatest(revenue, 0)) OVER w AS so_far,
         sum(greatest(revenue, 0)) OVER () AS whole
  FROM revenues WINDOW w AS (ORDER BY revenue DESC, sku_id)
)
SELECT sku_id, revenue, revenue_rank, CAST(so_far AS DOUBLE) / nullif(whole, 0) AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN 5 * (so_far - revenue) < 4 * whole THEN 'A'
            WHEN 20 * (so_far - revenue) < 19 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
