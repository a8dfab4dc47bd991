-- with: current_prices
WITH jumps AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS previous_close
    FROM current_prices
    WHERE close > 0
    QUALIFY greatest(close, previous_close) > 4 * least(close, previous_close)
)
SELECT symbol, ts, 'jump' AS check_name, fetched_at FROM jumps
UNION ALL
SELECT symbol, ts, 'missing_price', fetched_at FROM current_prices WHERE open + high + low + close IS NULL
UNION ALL
SELECT symbol, ts, 'not_positive', fetched_at FROM current_prices WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL
SELECT symbol, ts, 'high_below_low', fetched_at FROM current_prices WHERE high < low
UNION ALL
SELECT symbol, ts, 'outside_range', fetched_at
FROM current_prices
WHERE open > high OR open < low OR close > high OR close < low
UNION ALL
SELECT symbol, ts, 'bad_volume', fetched_at FROM current_prices WHERE volume IS NULL OR volume < 0
