-- The fields of each delivered data line as text and as typed values.
WITH split AS (
  SELECT file_name, line_no,
         regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){0,10}') AS well_formed,
         [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
          FOR f IN regexp_extract_all(if(well_formed, ',' || raw_line, ''), ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
  FROM sales_file_lines WHERE line_no > 1 AND raw_line <> ''
),
texts AS (
  SELECT *, [if(f IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN'), NULL, f)
             FOR f IN [if(i IN (3, 4, 5, 9, 11), fields[i], trim(fields[i], ' ')) FOR i IN range(1, 12)]] AS text
  FROM split
),
numbers AS (SELECT *, [if(regexp_full_match(f, '[+-]?\d+(\.\d+)?'), f, NULL) FOR f IN text] AS number FROM texts),
doubles AS (SELECT *, [if(isfinite(d), d, NULL) FOR d IN [try_cast(f AS DOUBLE) FOR f IN number]] AS real FROM numbers)
SELECT file_name, line_no, well_formed, text,
       if(regexp_full_match(text[1], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND text[1] >= '0001',
          try_cast(text[1] AS TIMESTAMP), NULL) AS sold_at,
       try_cast(regexp_extract(number[2], '^([^.]+)(\.0+)?$', 1) AS BIGINT) AS receipt_id,
       text[3] AS store_id, text[4] AS sku_id, text[5] AS customer_id,
       try_cast(regexp_extract(number[6], '^([^.]+)(\.0+)?$', 1) AS BIGINT) AS quantity,
       real[7] AS unit_price, try_cast(number[8] AS DECIMAL(18, 2)) AS total_value, text[9] AS channel,
       real[10] AS discount_pct, text[11] AS promo_id, real[6] AS fractional_quantity
FROM doubles
