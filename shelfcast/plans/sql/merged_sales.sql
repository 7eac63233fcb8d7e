-- uses: clean_sales
SELECT s.*, p.sku_name, p.category, p.subcategory, p.brand, p.unit_price AS unit_price_sku, p.cost_price,
       t.store_name, t.city, t.store_type, t.opening_date, c.segment, c.city AS city_cust, c.signup_date,
       CAST(year(sold_at) AS INT) AS year, CAST(month(sold_at) AS INT) AS month,
       CAST(week(sold_at) AS INT) AS week, dayname(sold_at) AS weekday
FROM clean_sales s
LEFT JOIN sku_master p ON s.sku_id = p.sku_id
LEFT JOIN store_master t ON s.store_id = t.store_id
LEFT JOIN customer_master c ON s.customer_id = c.cust_id
