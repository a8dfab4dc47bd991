-- with: panel
WITH cells AS (
    SELECT
        pair_id,
        period,
        unnest(range(1, 14))::INTEGER AS column_number,
        unnest([
            'indicator', 'px_open', 'px_high', 'px_low', 'px_close', 'px_avg_close', 'px_avg_volume',
            'px_return_pct', 'px_range_pct', 'indicator_z', 'px_close_z', 'indicator_change_pct', 'rolling_corr'
        ]) AS measure,
        unnest([
            indicator, px_open, px_high, px_low, px_close, px_avg_close, px_avg_volume,
            px_return_pct, px_range_pct, indicator_z, px_close_z, indicator_change_pct, rolling_corr
        ]) AS value
    FROM panel
)
SELECT
    pair_id,
    measure,
    column_number,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    last(value ORDER BY period) AS latest_value
FROM cells
GROUP BY ALL
