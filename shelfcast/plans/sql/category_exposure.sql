-- uses: risk_scores
SELECT coalesce(category, 'Unknown') AS category,
       count(*) FILTER (action = 'Reorder Now') AS stockout_risk_skus,
       count(*) FILTER (action = 'Markdown / Clear') AS markdown_skus,
       count(*) FILTER (action = 'Watch / Volatile') AS watch_skus,
       count(*) FILTER (action = 'Healthy') AS healthy_skus,
       CAST(sum(stock_on_hand) AS BIGINT) AS stock_units, sum(greatest(stock_on_hand, 0) * cost_price) AS stock_value,
       if(sum(avg_weekly_demand) = 0, 99, stock_units / sum(avg_weekly_demand)) AS weeks_cover,
       sum(sales_at_risk) AS sales_at_risk, sum(capital_locked) AS capital_locked
FROM risk_scores GROUP BY 1
