-- with: ingest_indicator_responses
SELECT
    series_id, ts, value,
    lag(ts) OVER history AS previous_ts,
    lag(value) OVER history AS previous_value,
    value - previous_value AS diff,
    (value / nullif(previous_value, 0) - 1) * 100 AS change_pct
FROM ingest_indicator_responses
WINDOW history AS (PARTITION BY series_id ORDER BY ts)
QUALIFY lead(ts) OVER history IS NULL
