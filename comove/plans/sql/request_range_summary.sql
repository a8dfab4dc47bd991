-- with: aligned_months, chart_ranges
SELECT
    request_id,
    count(period) AS n_months,
    min(period) AS first_period,
    max(period) AS last_period,
    (arg_max(indicator, period) / nullif(arg_min(indicator, period), 0) - 1) * 100 AS indicator_move_pct,
    (arg_max(px_close, period) / nullif(arg_min(px_close, period), 0) - 1) * 100 AS px_move_pct,
    CASE WHEN count(period) >= 6 THEN nullif(corr(indicator, px_close), 'NaN') END AS level_corr
FROM chart_ranges
LEFT JOIN aligned_months
    ON chart_ranges.pair_id = aligned_months.pair_id
    AND indicator IS NOT NULL
    AND px_close IS NOT NULL
    AND coalesce(strftime(period, '%Y-%m') >= first_month, true)
    AND coalesce(strftime(period, '%Y-%m') <= last_month, true)
WHERE chart = 'zscore'
GROUP BY request_id
