-- uses: ingest_sales_files
WITH loadable AS (
  SELECT file_name, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM ingest_sales_files) GROUP BY 1
)
SELECT file_name, count(line_no) AS data_lines, count(fault) AS bad_lines,
       min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line, arg_min(fault, line_no) AS first_fault,
       count(fault) = 0 AS accepted, if(count(fault) = 0, coalesce(max(distinct_rows), 0), 0) AS loaded_rows
FROM (SELECT DISTINCT file_name FROM sales_file_lines)
LEFT JOIN ingest_sales_files USING (file_name) LEFT JOIN loadable USING (file_name)
GROUP BY file_name
