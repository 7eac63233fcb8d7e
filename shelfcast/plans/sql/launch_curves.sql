-- uses: weekly_demand, demand_calendar
WITH launched AS (
  SELECT sku_id, CAST(date_trunc('week', launch_date) AS DATE) + 6 AS launch_week FROM sku_launches
  WHERE launch_week > (SELECT min(date) FROM demand_calendar)
)
SELECT coalesce(m.category, 'Unknown') AS category, CAST((date - launch_week) // 7 + 1 AS INT) AS week_on_sale,
       count(*) AS launches, avg(CAST(quantity > 0 AS INT)) AS selling_share, avg(quantity) AS mean_units
FROM launched JOIN sku_master m USING (sku_id) JOIN weekly_demand USING (sku_id)
WHERE date BETWEEN launch_week AND launch_week + 12 * 7 GROUP BY 1, 2
