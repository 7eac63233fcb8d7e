-- uses: stock_ledger
-- Units are numbered in the order of their arrival; those beyond the total of all falls are still there.
WITH moves AS (
  SELECT *, greatest(stock_on_hand, 0) - lag(greatest(stock_on_hand, 0), 1, 0) OVER pair AS change
  FROM stock_ledger WINDOW pair AS (PARTITION BY store_id, sku_id ORDER BY valid_from)
),
lots AS (
  SELECT store_id, sku_id, valid_from, (SELECT max(valid_to) FROM stock_ledger) - valid_from AS age,
         least(change, sum(greatest(change, 0)) OVER (pair ORDER BY valid_from) + sum(least(change, 0)) OVER pair)
           AS units
  FROM moves WINDOW pair AS (PARTITION BY store_id, sku_id)
)
SELECT store_id, sku_id, CAST(sum(units) AS BIGINT) AS stock_on_hand,
       CAST(sum(if(age <= 30, units, 0)) AS BIGINT) AS units_0_30,
       CAST(sum(if(age BETWEEN 31 AND 90, units, 0)) AS BIGINT) AS units_31_90,
       CAST(sum(if(age BETWEEN 91 AND 180, units, 0)) AS BIGINT) AS units_91_180,
       CAST(sum(if(age > 180, units, 0)) AS BIGINT) AS units_over_180,
       min(valid_from) AS oldest_received, sum(units * age) / sum(units) AS mean_age_days,
       units_over_180 * coalesce(any_value(cost_price), 0) AS aged_value
FROM lots LEFT JOIN sku_master USING (sku_id) WHERE units > 0 GROUP BY store_id, sku_id
