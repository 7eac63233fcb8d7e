-- uses: category_sales
WITH lines AS (
  SELECT coalesce(strftime(sold_at, '%Y-%m'), 'Unknown') AS m, category AS c,
         coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS h, receipt_id, quantity, total_value
  FROM category_sales
)
SELECT CAST(grouping(m, c, h) AS INT) AS total_level,
       coalesce(m, 'All') AS month, coalesce(c, 'All') AS category, coalesce(h, 'All') AS channel,
       count(*) AS line_count, count(DISTINCT receipt_id) AS receipts,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
FROM lines GROUP BY CUBE (m, c, h) HAVING count(*) > 0
