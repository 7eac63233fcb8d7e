-- uses: numbered_demand
WITH holdout AS (
  SELECT quantity, quantity - lag_4 AS baseline_miss, quantity - greatest(roll_mean_4, 0) AS miss
  FROM numbered_demand WHERE weeks_back <= 9
),
errors AS (
  SELECT coalesce(100 * sum(abs(baseline_miss)) / greatest(sum(abs(quantity)), 1), 0) AS baseline_wape,
         coalesce(100 * sum(abs(miss)) / greatest(sum(abs(quantity)), 1), 0) AS model_wape,
         coalesce(avg(abs(baseline_miss)), 0) AS baseline_mae, coalesce(avg(abs(miss)), 0) AS model_mae,
         coalesce(sqrt(avg(miss * miss)), 0) AS model_rmse
  FROM holdout
)
SELECT *, 100 * (baseline_wape - model_wape) / if(baseline_wape = 0, 1, baseline_wape) AS improvement_pct FROM errors
