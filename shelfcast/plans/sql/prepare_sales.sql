-- uses: distinct_sales
SELECT coalesce(strftime(sold_at, '%Y-%m'), 'Unknown') AS month, count(*) AS line_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
FROM distinct_sales GROUP BY 1
