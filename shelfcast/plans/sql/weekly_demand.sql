-- uses: distinct_sales, demand_calendar
WITH sold AS (SELECT sku_id, sale_week AS date, sum(quantity) AS units FROM distinct_sales GROUP BY ALL),
panel AS (
  SELECT grid.*, CAST(coalesce(units, 0) AS BIGINT) AS quantity
  FROM (SELECT * FROM sku_master, demand_calendar) grid LEFT JOIN sold USING (sku_id, date)
)
SELECT sku_id, date, quantity, category, subcategory,
       coalesce(unit_price, 0) AS unit_price, coalesce(cost_price, 0) AS cost_price,
       CAST(month(date) AS INT) AS month, CAST(week(date) AS INT) AS weekofyear, CAST(year(date) AS INT) AS year,
       CAST(lag(quantity, 1, 0) OVER w AS DOUBLE) AS lag_1,
       CAST(lag(quantity, 2, 0) OVER w AS DOUBLE) AS lag_2,
       CAST(lag(quantity, 4, 0) OVER w AS DOUBLE) AS lag_4,
       CAST(lag(quantity, 8, 0) OVER w AS DOUBLE) AS lag_8,
       if(week_no > 4, avg(quantity) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS roll_mean_4,
       if(week_no > 8, avg(quantity) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS roll_mean_8,
       if(week_no > 8, stddev_samp(quantity) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS roll_std_8
FROM panel
WINDOW w AS (PARTITION BY sku_id ORDER BY date)
