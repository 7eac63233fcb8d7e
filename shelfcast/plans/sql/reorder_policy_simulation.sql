-- uses: numbered_demand, inventory_position
WITH RECURSIVE weeks AS MATERIALIZED (
  SELECT sku_id, week_no, unit_price, greatest(quantity, 0) AS demand, recent,
         greatest((lag_3 + lag_2 + lag_1 + quantity) / 4, 0) AS f1,
         greatest((lag_2 + lag_1 + quantity + f1) / 4, 0) AS f2,
         greatest((lag_1 + quantity + f1 + f2) / 4, 0) AS f3,
         greatest((quantity + f1 + f2 + f3) / 4, 0) AS f4,
         (f1 + f2 + f3 + f4) / 4 AS f5,
         (f2 + f3 + f4 + f5) / 4 AS f6,
         CAST(greatest(ceil(f1 + f2 + f3 + f4 + f5 + f6 + safety_stock), 0) AS BIGINT) AS target
  FROM (
    SELECT *, lag(quantity, 3) OVER w AS lag_3, avg(quantity) OVER (w ROWS 7 PRECEDING) AS recent
    FROM numbered_demand WINDOW w AS (PARTITION BY sku_id ORDER BY week_no)
  ) JOIN inventory_position USING (sku_id)
),
course(sku_id, week_no, stock, lost, ordered, due_in_two, due_next) AS (
  SELECT sku_id, week_no, target, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM weeks WHERE week_no = 8
  UNION ALL
  SELECT sku_id, week_no, remaining, greatest(-balance, 0),
         if(recent > 0 AND held <= 2 * recent, greatest(target - held, 0), 0), ordered, due_in_two
  FROM (
    SELECT w.*, ordered, due_in_two, stock + due_next - demand AS balance, greatest(balance, 0) AS remaining,
           remaining + ordered + due_in_two AS held
    FROM course c JOIN weeks w ON w.sku_id = c.sku_id AND w.week_no = c.week_no + 1
  )
)
SELECT sku_id, arg_min(stock, week_no) AS opening_stock,
       CAST(sum(demand) FILTER (week_no > 8) AS BIGINT) AS demand_units, CAST(sum(lost) AS BIGINT) AS lost_units,
       count(*) FILTER (ordered > 0) AS order_count, CAST(sum(ordered) AS BIGINT) AS ordered_units,
       avg(stock) FILTER (week_no > 8) AS mean_stock, arg_max(stock, week_no) AS closing_stock,
       lost_units * any_value(unit_price) AS lost_revenue
FROM course JOIN weeks USING (sku_id, week_no) GROUP BY sku_id
