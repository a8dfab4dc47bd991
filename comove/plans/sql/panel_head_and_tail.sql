-- with: panel
SELECT 'head' AS edge, * FROM panel QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY period) <= 5
UNION ALL
SELECT 'tail', * FROM panel QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY period DESC) <= 5
