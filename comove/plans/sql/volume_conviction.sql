-- with: current_prices
WITH rated AS (
    SELECT
        symbol,
        ts,
        round((close / lag(close) OVER earlier - 1) * 100, 4) AS move,
        volume::HUGEINT * 40 > 3 * sum(volume) OVER earlier AS is_heavy
    FROM current_prices
    WHERE ts >= DATE '1978-01-01' AND close > 0 AND volume >= 0
    WINDOW earlier AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 20
)
SELECT
    symbol,
    date_trunc('month', ts)::DATE AS period,
    count(*) AS n_rated,
    count(*) FILTER (is_heavy AND move >= 2) AS n_strong_up,
    count(*) FILTER (is_heavy AND move <= -2) AS n_strong_down,
    count(*) FILTER (NOT is_heavy AND abs(move) >= 2) AS n_weak
FROM rated
GROUP BY ALL
