-- uses: category_sales, sales_days
WITH sold AS (
  SELECT category, CAST(sold_at AS DATE) AS day, sum(quantity) AS amount
  FROM category_sales WHERE sold_at IS NOT NULL GROUP BY ALL
),
daily AS (
  SELECT category, day, coalesce(amount, 0) AS amount, avg(coalesce(amount, 0)) OVER (PARTITION BY category) AS usual
  FROM (FROM (SELECT DISTINCT category FROM sold), sales_days) LEFT JOIN sold USING (category, day)
),
slots AS (SELECT *, unnest(['weekday', 'month']) AS slot_kind, unnest([isodow(day), month(day)]) AS slot FROM daily)
SELECT category, slot_kind, CAST(slot AS INT) AS slot, CAST(count(*) AS INT) AS day_count,
       CAST(sum(amount) AS BIGINT) AS units, if(max(usual) > 0, avg(amount) / max(usual), NULL) AS seasonal_index
FROM slots GROUP BY 1, 2, 3
