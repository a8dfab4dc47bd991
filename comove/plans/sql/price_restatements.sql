-- with: clean_prices
WITH compared AS (
    SELECT
        *,
        lag(close) OVER (PARTITION BY symbol, ts ORDER BY fetched_at) AS previous_close,
        abs(close - previous_close) >= 0.00005 AS is_restated
    FROM clean_prices
    WHERE close > 0
)
SELECT
    symbol,
    fetched_at,
    count(previous_close) AS n_compared,
    count(*) FILTER (is_restated) AS n_restated,
    min(ts) FILTER (is_restated) AS first_ts,
    max(ts) FILTER (is_restated) AS last_ts,
    median(close / previous_close) FILTER (is_restated) AS median_ratio
FROM compared
GROUP BY symbol, fetched_at
HAVING n_restated > 0
