-- Every day from the first to the last dated sale.
SELECT CAST(unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY)) AS DATE) AS day
FROM (SELECT CAST(sold_at AS DATE) AS sold_on FROM sales_transactions)
