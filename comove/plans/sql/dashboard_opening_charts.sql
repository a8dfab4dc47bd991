-- with: panel
SELECT
    unnest(['zscore', 'zscore', 'correlation', 'change', 'change']) AS chart,
    pair_id,
    period,
    unnest(['indicator_z', 'px_close_z', 'rolling_corr', 'px_return_pct', 'indicator_change_pct']) AS trace,
    unnest([indicator_z, px_close_z, rolling_corr, px_return_pct, indicator_change_pct]) AS value
FROM panel
