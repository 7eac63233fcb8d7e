-- uses: numbered_demand
WITH labelled AS (SELECT * REPLACE (coalesce(category, 'Unknown') AS category) FROM numbered_demand),
levels AS (
  SELECT sku_id, category, max(date) AS last_week, greatest(avg(quantity), 0) AS level,
         unnest([1, 2, 3, 4, 5, 6]) AS ahead
  FROM labelled WHERE weeks_back <= 8 GROUP BY 1, 2
),
weekly AS (SELECT category, weeks_back, sum(quantity) AS units FROM labelled GROUP BY 1, 2),
bases AS (
  SELECT category, avg(units) AS base FROM weekly WHERE weeks_back BETWEEN 53 AND 60
  GROUP BY 1 HAVING count(*) = 8 AND base > 0
)
SELECT sku_id, l.category, last_week + 7 * ahead AS forecast_week,
       if(base IS NULL, 1, greatest(units / base, 0)) AS seasonal_factor, level * seasonal_factor AS forecast_units
FROM levels l LEFT JOIN bases b ON b.category = l.category
LEFT JOIN weekly w ON w.category = l.category AND w.weeks_back = 53 - ahead
