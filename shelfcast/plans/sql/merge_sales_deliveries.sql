-- uses: ingest_sales_files
WITH arrivals AS (
  SELECT * EXCLUDE (fault) FROM ingest_sales_files WHERE fault IS NULL
  UNION ALL BY NAME
  SELECT * EXCLUDE (posted_at) FROM sales_transactions
),
firsts AS (
  SELECT file_name, line_no, row_number() OVER (
           PARTITION BY sold_at, receipt_id, store_id, sku_id, customer_id, quantity, unit_price, total_value, channel,
                        discount_pct, promo_id
           ORDER BY file_name NULLS FIRST, line_no) = 1 AS is_new
  FROM arrivals
)
SELECT file_name, count(line_no) AS data_lines, count(fault) AS quarantined, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new) AS already_known,
       CAST(coalesce(sum(total_value) FILTER (is_new), 0) AS DECIMAL(28, 2)) AS inserted_revenue
FROM (SELECT DISTINCT file_name FROM sales_file_lines)
LEFT JOIN ingest_sales_files USING (file_name) LEFT JOIN firsts USING (file_name, line_no)
GROUP BY file_name
