-- uses: numbered_demand
WITH RECURSIVE quantities AS MATERIALIZED (SELECT sku_id, week_no, quantity FROM numbered_demand),
smoothed AS (
  SELECT m.sku_id, tenths / 10 AS alpha, 1 AS week_no,
         CAST(coalesce(quantity, 0) AS DOUBLE) AS level, 0::DOUBLE AS error
  FROM sku_master m LEFT JOIN quantities q ON q.sku_id = m.sku_id AND q.week_no = 1, range(1, 10) t(tenths)
  UNION ALL
  SELECT s.sku_id, alpha, s.week_no + 1, alpha * quantity + (1 - alpha) * level, error + pow(quantity - level, 2)
  FROM smoothed s JOIN quantities q ON q.sku_id = s.sku_id AND q.week_no = s.week_no + 1
),
best AS (
  SELECT * FROM smoothed WHERE week_no = (SELECT coalesce(max(week_no), 1) FROM quantities)
  QUALIFY error <= min(error) OVER (PARTITION BY sku_id) * (1 + 1e-9)
)
SELECT sku_id, alpha, error AS squared_error, greatest(6 * level, 0) AS forecast_6w_units
FROM best QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY alpha) = 1
