-- with: panel
WITH layouts (stage, measures) AS (
    VALUES
        ('indicators_all', ['value']),
        ('indicators_cut', ['value']),
        ('prices_all', ['open', 'high', 'low', 'close', 'volume']),
        ('prices_cut', ['open', 'high', 'low', 'close', 'volume']),
        ('bars', [
            'px_open', 'px_high', 'px_low', 'px_close', 'px_avg_close', 'px_avg_volume', 'px_return_pct', 'px_range_pct'
        ]),
        ('joined', [
            'indicator', 'px_open', 'px_high', 'px_low', 'px_close', 'px_avg_close', 'px_avg_volume',
            'px_return_pct', 'px_range_pct'
        ]),
        ('panel', [
            'indicator', 'px_open', 'px_high', 'px_low', 'px_close', 'px_avg_close', 'px_avg_volume',
            'px_return_pct', 'px_range_pct', 'indicator_z', 'px_close_z', 'indicator_change_pct', 'rolling_corr'
        ])
), stage_rows (stage, ts, cells) AS (
    SELECT 'indicators_all', ts, [value] FROM current_observations
    UNION ALL
    SELECT 'indicators_cut', ts, [value] FROM current_observations WHERE ts >= DATE '1978-01-01'
    UNION ALL
    SELECT 'prices_all', ts, [open, high, low, close, volume] FROM current_prices WHERE ts >= DATE '1950-01-01'
    UNION ALL
    SELECT 'prices_cut', ts, [open, high, low, close, volume] FROM current_prices WHERE ts >= DATE '1978-01-01'
    UNION ALL
    SELECT 'bars', period, [*COLUMNS('^px_')] FROM monthly_bars
    UNION ALL
    SELECT 'joined', period, [*COLUMNS('^indicator$|^px_')] FROM aligned_months
    UNION ALL
    SELECT 'panel', period, [*COLUMNS(* EXCLUDE (pair_id, period))] FROM panel
)
SELECT
    stage,
    measures[place] AS measure,
    count(ts) AS n_rows,
    len(measures)::INTEGER AS n_columns,
    count(ts) - count(cells[place]) AS n_missing,
    min(ts) AS first_date,
    max(ts) AS last_date
FROM (SELECT *, generate_subscripts(measures, 1) AS place FROM layouts)
LEFT JOIN stage_rows USING (stage)
GROUP BY ALL
