-- uses: risk_views
SELECT category_filter, action, count(*) AS skus FROM risk_views GROUP BY ALL
