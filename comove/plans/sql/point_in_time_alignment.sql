-- with: monthly_bars, clean_indicators
WITH months AS (
    SELECT DISTINCT period FROM monthly_bars
), known AS (
    SELECT series_id, period, max({'ts': ts, 'fetched_at': fetched_at, 'value': value}) AS reading
    FROM clean_indicators
    JOIN months ON greatest(ts, fetched_at) < period + INTERVAL 1 MONTH
    WHERE value IS NOT NULL AND ts >= DATE '1978-01-01'
    GROUP BY ALL
)
SELECT
    pair_id,
    period,
    px_close,
    reading.ts AS known_ts,
    reading.value AS known_value,
    reading.fetched_at AS known_at,
    date_diff('month', reading.ts, period)::INTEGER AS age_months
FROM series_pairs
JOIN monthly_bars USING (symbol)
JOIN known USING (series_id, period)
