-- uses: traced_returns
SELECT coalesce(store_id, 'Unknown') AS store_id, count(*) FILTER (status = 'matched') AS matched,
       count(*) FILTER (status = 'unmatched') AS unmatched, count(*) FILTER (status = 'untraceable') AS untraceable,
       CAST(coalesce(-sum(total_value) FILTER (status = 'unmatched'), 0) AS DECIMAL(28, 2)) AS unmatched_refunds,
       avg(sold_at::DATE - purchased_at::DATE) AS mean_days_to_return,
       unmatched / nullif(count(*) - untraceable, 0) AS unmatched_share
FROM traced_returns GROUP BY 1
