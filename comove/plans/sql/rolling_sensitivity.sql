-- with: aligned_months
SELECT
    pair_id,
    period,
    count(x + y) OVER recent AS n_months,
    CASE WHEN n_months >= 6 THEN nullif(regr_slope(y, x) OVER recent, 'NaN') END AS slope,
    CASE WHEN slope IS NOT NULL THEN regr_intercept(y, x) OVER recent END AS intercept,
    CASE WHEN n_months >= 6 THEN nullif(corr(x, y) OVER recent, 'NaN') END AS swing_corr
FROM (SELECT pair_id, period, indicator_change_pct AS x, px_return_pct AS y FROM aligned_months)
WINDOW recent AS (PARTITION BY pair_id ORDER BY period ROWS 11 PRECEDING)
