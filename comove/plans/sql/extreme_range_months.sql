-- with: aligned_months
SELECT
    pair_id,
    side,
    row_number() OVER (PARTITION BY pair_id, side ORDER BY toward * round(px_range_pct, 9), period)::INTEGER AS place,
    period, px_range_pct, px_return_pct, indicator, indicator_change_pct
FROM (SELECT *, unnest(['volatile', 'calm']) AS side, unnest([-1, 1]) AS toward FROM aligned_months)
WHERE px_range_pct IS NOT NULL
QUALIFY place <= 3
