-- uses: distinct_sales, sales_days, promo_coverage
WITH reach AS (SELECT promo_id, count(*) AS skus FROM promo_coverage GROUP BY 1),
days AS (
  SELECT promo_id, count(*) FILTER (day >= start_date) AS days_on, count(*) FILTER (day < start_date) AS days_before
  FROM promotions JOIN sales_days ON day BETWEEN start_date - 28 AND end_date WHERE start_date <= end_date GROUP BY 1
),
sold AS (
  SELECT c.promo_id, sum(quantity) FILTER (sold_at >= start_date) AS units_on,
         sum(quantity) FILTER (sold_at < start_date) AS units_before
  FROM promo_coverage c JOIN distinct_sales USING (sku_id)
  WHERE start_date <= end_date AND CAST(sold_at AS DATE) BETWEEN start_date - 28 AND end_date GROUP BY 1
)
SELECT promo_id, coalesce(skus, 0) AS covered_skus,
       CAST(coalesce(days_on, 0) AS INT) AS promo_days, CAST(coalesce(days_before, 0) AS INT) AS before_days,
       CAST(coalesce(units_on, 0) AS BIGINT) AS promo_units, CAST(coalesce(units_before, 0) AS BIGINT) AS before_units,
       if(promo_days > 0 AND before_days > 0 AND before_units > 0,
          (promo_units / promo_days) / (before_units / before_days), NULL) AS uplift
FROM promotions LEFT JOIN reach USING (promo_id) LEFT JOIN days USING (promo_id) LEFT JOIN sold USING (promo_id)
