-- uses: distinct_sales
SELECT period, count(*) AS transactions, count(DISTINCT sku_id) AS skus, count(DISTINCT store_id) AS stores,
       count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(total_value), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM (SELECT *, unnest(['All', strftime(sold_at, '%Y-%m')]) AS period FROM distinct_sales)
WHERE period IS NOT NULL GROUP BY 1
