-- The moving-average forecast as it would have been made in each past week, beside what was then sold.
-- uses: numbered_demand
WITH origins AS (
  SELECT sku_id, date AS origin, lag(quantity, 3) OVER w AS a, lag(quantity, 2) OVER w AS b, lag(quantity) OVER w AS c,
         quantity AS d
  FROM numbered_demand WINDOW w AS (PARTITION BY sku_id ORDER BY date) QUALIFY week_no > 3 AND weeks_back > 6
),
steps AS (
  SELECT sku_id, origin, greatest((a + b + c + d) / 4, 0) AS e, greatest((b + c + d + e) / 4, 0) AS f,
         greatest((c + d + e + f) / 4, 0) AS g, greatest((d + e + f + g) / 4, 0) AS h,
         greatest((e + f + g + h) / 4, 0) AS i, greatest((f + g + h + i) / 4, 0) AS j
  FROM origins
),
forecasts AS (
  SELECT sku_id, origin, unnest([1, 2, 3, 4, 5, 6]) AS horizon, unnest([e, f, g, h, i, j]) AS forecast FROM steps
)
SELECT f.*, t.quantity AS actual, if(horizon <= 4, t.lag_4, t.lag_8) AS baseline
FROM forecasts f JOIN numbered_demand t ON t.sku_id = f.sku_id AND t.date = origin + 7 * horizon
