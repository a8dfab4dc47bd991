-- with: ingest_price_files
SELECT
    symbol, ts, close, volume, file_id,
    lag(ts) OVER history AS previous_ts,
    lag(close) OVER history AS previous_close,
    (close / nullif(previous_close, 0) - 1) * 100 AS move_pct
FROM ingest_price_files
WINDOW history AS (PARTITION BY symbol ORDER BY ts)
QUALIFY lead(ts) OVER history IS NULL
