-- uses: risk_scores
WITH levels AS (
  SELECT *, unnest(range(CAST(forecast_6w_units + 12 * sqrt(forecast_6w_units) + 40 AS BIGINT))) AS level
  FROM risk_scores WHERE forecast_6w_units > 0 AND unit_price > 0 AND cost_price > 0
),
units AS (
  SELECT sku_id, cost_price,
         unit_price * least(1, sum(exp(level * ln(forecast_6w_units) - forecast_6w_units - lgamma(level + 1)))
                                 OVER (PARTITION BY sku_id ORDER BY level DESC)) AS gain
  FROM levels QUALIFY level > greatest(stock_on_hand, 0)
)
SELECT min_yield, count(DISTINCT sku_id) AS skus, count(sku_id) AS order_units,
       coalesce(sum(cost_price), 0) AS budget, coalesce(sum(gain), 0) AS expected_gain
FROM unnest([0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 1, 1.25, 1.5, 1.75, 2, 3]::DOUBLE[]) steps(min_yield)
LEFT JOIN units ON gain > min_yield * cost_price
GROUP BY min_yield
