-- uses: numbered_demand
WITH misses AS (
  SELECT sku_id, week_no, weeks_back, unnest([1, 2, 3, 4]) AS rule,
         abs(quantity - greatest(unnest([roll_mean_4, roll_mean_8, lag_4, lag_1]), 0)) AS miss
  FROM sku_master LEFT JOIN numbered_demand USING (sku_id)
),
errors AS (
  SELECT sku_id, rule, coalesce(sum(miss) FILTER (week_no > 8 AND weeks_back > 9), 0) AS selection_error,
         coalesce(sum(miss) FILTER (weeks_back <= 9), 0) AS holdout_error
  FROM misses GROUP BY 1, 2
)
SELECT sku_id, ['roll_mean_4', 'roll_mean_8', 'lag_4', 'lag_1'][rule] AS method, selection_error, holdout_error,
       first_value(holdout_error) OVER (PARTITION BY sku_id ORDER BY rule) AS default_error
FROM errors QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY selection_error, rule) = 1
