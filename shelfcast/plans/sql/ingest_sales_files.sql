-- uses: parsed_lines
SELECT * EXCLUDE (well_formed, text, fractional_quantity),
       CASE WHEN NOT well_formed THEN 'bad_record'
            WHEN text[1] IS NOT NULL AND sold_at IS NULL THEN 'bad_date'
            WHEN text[2] IS NOT NULL AND receipt_id IS NULL OR text[6] IS NOT NULL AND quantity IS NULL
              OR text[7] IS NOT NULL AND unit_price IS NULL OR text[8] IS NOT NULL AND total_value IS NULL
              OR text[10] IS NOT NULL AND discount_pct IS NULL THEN 'bad_number' END AS fault
FROM parsed_lines
