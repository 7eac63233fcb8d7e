-- Each risk row once per dashboard view that holds it.
-- uses: risk_scores
WITH labelled AS (SELECT * REPLACE (coalesce(category, 'Unknown') AS category) FROM risk_scores)
SELECT 'All' AS category_filter, * FROM labelled
UNION ALL
SELECT category, * FROM labelled WHERE category <> 'All'
