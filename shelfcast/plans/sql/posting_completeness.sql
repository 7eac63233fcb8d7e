-- uses: distinct_sales
SELECT *, sum(line_count) OVER (ORDER BY weeks_late) / sum(line_count) OVER () AS known_share
FROM (
  SELECT CAST(greatest((CAST(date_trunc('week', posted_at) AS DATE) + 6 - sale_week) // 7, 0) AS INT) AS weeks_late,
         count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
  FROM distinct_sales WHERE sold_at IS NOT NULL GROUP BY 1
)
