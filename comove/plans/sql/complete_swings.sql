-- with: aligned_months
SELECT pair_id, period, series_id, symbol, indicator_change_pct AS x, px_return_pct AS y
FROM aligned_months
WHERE x IS NOT NULL AND y IS NOT NULL
