-- with: current_prices
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol ORDER BY ts)
            - row_number() OVER (PARTITION BY symbol, close ORDER BY ts) AS run,
        ts = max(ts) OVER (PARTITION BY symbol) AS is_last
    FROM current_prices
    WHERE close IS NOT NULL
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_days, close, bool_or(is_last) AS is_ongoing
FROM numbered
GROUP BY symbol, close, run
HAVING count(*) >= 10
