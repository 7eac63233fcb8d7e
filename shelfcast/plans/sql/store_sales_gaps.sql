-- uses: sales_days
WITH silent AS (
  SELECT store_id, day FROM store_master JOIN sales_days ON day >= coalesce(opening_date, day)
  EXCEPT SELECT store_id, CAST(sold_at AS DATE) FROM sales_transactions
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INT) AS run FROM silent)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INT) AS gap_days
FROM runs GROUP BY store_id, run
