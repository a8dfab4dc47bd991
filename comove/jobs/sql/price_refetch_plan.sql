-- with: current_prices
WITH days AS (
    SELECT market_id, symbol, ts, close, true AS has_row
    FROM current_prices JOIN instruments USING (symbol)
    WHERE ts >= DATE '1978-01-01' AND market_id IS NOT NULL
), spans AS (
    SELECT market_id, symbol, min(ts) AS span_start, max(ts) AS span_end FROM days GROUP BY ALL
), grid AS (
    SELECT market_id, symbol, ts, close, has_row
    FROM spans JOIN (SELECT DISTINCT market_id, ts FROM days) USING (market_id)
    LEFT JOIN days USING (market_id, symbol, ts)
    WHERE ts BETWEEN span_start AND span_end
), trading AS (
    SELECT market_id, ts, ts = max(ts) OVER (PARTITION BY market_id, date_trunc('month', ts)) AS ends_month
    FROM grid
    GROUP BY market_id, ts
    HAVING 2 * count(close) >= count(*)
), runs AS (
    SELECT *, count(close) OVER (PARTITION BY symbol ORDER BY ts) AS run FROM grid JOIN trading USING (market_id, ts)
)
SELECT
    symbol,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS n_days,
    count(*) - count(has_row) AS n_absent,
    count(*) FILTER (ends_month) AS n_month_ends
FROM runs
WHERE close IS NULL
GROUP BY symbol, run
