-- uses: numbered_demand
WITH moments AS (
  SELECT *, sum(quantity) OVER earlier AS s, sum(CAST(quantity AS HUGEINT) * quantity) OVER earlier AS q
  FROM numbered_demand WINDOW earlier AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT sku_id, date AS week, quantity, roll_mean_8, roll_std_8, (quantity - roll_mean_8) / roll_std_8 AS z_score
FROM moments
WHERE week_no > 8 AND 8 * q > s * s AND 8 * quantity > s
  AND 7 * (8 * quantity - s) * (8 * quantity - s) > 72 * (8 * q - s * s)
