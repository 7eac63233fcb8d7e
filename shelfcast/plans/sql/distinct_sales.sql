-- One of each set of equal sales lines, with the Sunday that ends its week.
SELECT *, CAST(date_trunc('week', sold_at) AS DATE) + 6 AS sale_week
FROM (SELECT DISTINCT * FROM sales_transactions)
