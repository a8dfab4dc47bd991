-- with: panel
SELECT pair_id, period, rolling_corr, cume_dist() OVER (ORDER BY rolling_corr) AS share_at_or_below
FROM panel
WHERE rolling_corr IS NOT NULL
QUALIFY period = max(period) OVER (PARTITION BY pair_id)
