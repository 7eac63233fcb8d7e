WITH lines AS (
  SELECT *, date_trunc('week', posted_at) > date_trunc('week', sold_at) AS late,
         (epoch_us(posted_at) - epoch_us(sold_at)) / 1e6 AS delay
  FROM (SELECT *, count(*) AS copies FROM sales_transactions GROUP BY ALL)
)
SELECT coalesce(store_id, 'Unknown') AS store_id, strftime(posted_at, '%Y-%m') AS posted_month,
       CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeat_rows,
       count(*) - count(sold_at) AS undated_rows, count(*) FILTER (late) AS late_rows,
       CAST(coalesce(sum(quantity) FILTER (late), 0) AS BIGINT) AS late_units,
       median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM lines GROUP BY 1, 2
