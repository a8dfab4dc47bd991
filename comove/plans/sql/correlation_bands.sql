-- with: panel
SELECT
    pair_id,
    period,
    rolling_corr,
    CASE
        WHEN rolling_corr >= 0.5 THEN 'positive'
        WHEN rolling_corr <= -0.5 THEN 'inverse'
        WHEN rolling_corr IS NOT NULL THEN 'decoupled'
    END AS band,
    round(rolling_corr - lag(rolling_corr) OVER (PARTITION BY pair_id ORDER BY period), 4) + 0.0 AS corr_diff
FROM panel
