-- with: monthly_bars
WITH arrivals AS (
    SELECT DISTINCT
        symbol,
        date_trunc('month', ts)::DATE AS period,
        coalesce(fetched_at <= (SELECT max(run_at) FROM refresh_runs), false) AS was_seen
    FROM prices
    WHERE ts >= DATE '1978-01-01'
), stored_spans AS (
    SELECT symbol, min(period) AS first_stored, max(period) AS last_stored FROM arrivals WHERE was_seen GROUP BY symbol
), affected AS (
    SELECT DISTINCT symbol, unnest([period, period + INTERVAL 1 MONTH])::DATE AS period FROM arrivals WHERE NOT was_seen
)
SELECT
    monthly_bars.* EXCLUDE (month_end),
    CASE
        WHEN NOT coalesce(monthly_bars.period BETWEEN first_stored AND last_stored, false) THEN 'inserted'
        WHEN affected.period IS NOT NULL THEN 'recomputed'
        ELSE 'kept'
    END AS merge_action
FROM monthly_bars
LEFT JOIN stored_spans USING (symbol)
LEFT JOIN affected USING (symbol, period)
