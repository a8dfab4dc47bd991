-- with: panel
SELECT
    pair_id,
    count(*) AS n_rows,
    13 AS n_columns,
    [
        'indicator', 'px_open', 'px_high', 'px_low', 'px_close', 'px_avg_close', 'px_avg_volume',
        'px_return_pct', 'px_range_pct', 'indicator_z', 'px_close_z', 'indicator_change_pct', 'rolling_corr'
    ] AS column_names,
    min(period) AS first_period,
    max(period) AS last_period
FROM panel
GROUP BY pair_id
