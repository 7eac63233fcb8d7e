-- uses: parsed_lines
SELECT file_name, line_no, sold_at, store_id, sku_id, fractional_quantity AS quantity, total_value
FROM parsed_lines WHERE sold_at IS NOT NULL AND total_value IS NOT NULL
