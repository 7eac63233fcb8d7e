WITH balances AS (
  SELECT sku_id, store_id, greatest(sum(stock_on_hand), 0) - greatest(sum(reorder_point), 0) AS balance
  FROM inventory_snapshot JOIN store_master USING (store_id) WHERE sku_id IS NOT NULL GROUP BY 1, 2
),
queued AS (
  SELECT *, sum(abs(balance)) OVER (PARTITION BY sku_id, sign(balance) ORDER BY abs(balance) DESC, store_id) AS up_to
  FROM balances
)
SELECT sku_id, g.store_id AS from_store, t.store_id AS to_store,
       CAST(least(g.up_to, t.up_to) - greatest(g.up_to - g.balance, t.up_to + t.balance) AS BIGINT) AS units
FROM queued g JOIN queued t USING (sku_id) WHERE g.balance > 0 AND t.balance < 0 AND units > 0
