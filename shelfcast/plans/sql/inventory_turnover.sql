-- uses: daily_stock_sales
WITH days AS (SELECT *, strftime(day, '%Y-%m') AS month FROM daily_stock_sales),
months AS (SELECT month, count(DISTINCT day) AS ledger_days FROM days GROUP BY 1)
SELECT coalesce(category, 'Unknown') AS category, month, count(*) AS tracked_days,
       avg(CAST(stock > 0 AS INT)) AS in_stock_share,
       sum(greatest(stock, 0) * coalesce(cost_price, 0)) / ledger_days AS avg_stock_value,
       CAST(sum(sold) AS BIGINT) AS sold_units, sum(sold * coalesce(cost_price, 0)) AS cost_of_sales,
       cost_of_sales / nullif(avg_stock_value, 0) * 365 / ledger_days AS annual_turns
FROM days JOIN sku_master USING (sku_id) JOIN months USING (month) GROUP BY 1, 2, ledger_days
