-- uses: ingest_sales_files
SELECT CAST(sold_at AS DATE) AS sale_day, coalesce(store_id, 'Unknown') AS store_id, count(*) AS line_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM ingest_sales_files WHERE fault IS NULL)
WHERE sold_at IS NOT NULL GROUP BY 1, 2
