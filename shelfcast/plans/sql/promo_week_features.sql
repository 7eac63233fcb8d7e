-- uses: demand_calendar, promo_coverage
WITH weeks AS (SELECT DISTINCT date + 7 * CAST(ahead AS INT) AS week FROM demand_calendar, range(7) t(ahead)),
running AS (
  SELECT *, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM promo_coverage
),
offers AS (
  SELECT sku_id, CAST(date_trunc('week', day) AS DATE) + 6 AS week, count(DISTINCT promo_id) AS campaigns,
         count(DISTINCT day) AS days, max(coalesce(discount_pct, 0)) AS discount
  FROM running GROUP BY 1, 2
)
SELECT sku_id, week, CAST(coalesce(campaigns, 0) AS INT) AS promo_count, CAST(coalesce(days, 0) AS INT) AS promo_days,
       coalesce(discount, 0) AS max_discount_pct
FROM (SELECT sku_id, week FROM sku_master, weeks) LEFT JOIN offers USING (sku_id, week)
