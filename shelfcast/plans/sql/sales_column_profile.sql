WITH kinds(column_name, kind) AS (
  VALUES ('sold_at', 'time'), ('receipt_id', 'number'), ('store_id', 'text'), ('sku_id', 'text'),
         ('customer_id', 'text'), ('quantity', 'number'), ('unit_price', 'number'), ('total_value', 'number'),
         ('channel', 'text'), ('discount_pct', 'number'), ('promo_id', 'text'), ('posted_at', 'time')
),
cells AS (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sales_transactions) ON COLUMNS(*) INTO NAME column_name VALUE cell
),
counts AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, (SELECT count(*) FROM sales_transactions) AS row_count,
       CAST((SELECT count(*) FROM sales_transactions) - coalesce(sum(n), 0) AS BIGINT) AS null_count,
       count(cell) AS distinct_count, coalesce(max(n), 0) AS top_count,
       CAST(if(kind = 'number', coalesce(sum(n) FILTER (try_cast(cell AS DOUBLE) < 0), 0), NULL) AS BIGINT)
         AS negative_count,
       CAST(if(kind = 'text', coalesce(sum(n) FILTER (cell <> trim(cell, ' ')), 0), NULL) AS BIGINT) AS padded_count
FROM kinds LEFT JOIN counts USING (column_name) GROUP BY column_name, kind
