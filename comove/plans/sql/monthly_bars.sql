-- with: current_prices
WITH traded AS (
    SELECT
        symbol,
        date_trunc('month', ts)::DATE AS period,
        count(*) AS n_days,
        first(open ORDER BY ts) FILTER (open IS NOT NULL) AS px_open,
        max(high) AS px_high,
        min(low) AS px_low,
        last(close ORDER BY ts) FILTER (close IS NOT NULL) AS px_close,
        CASE WHEN min(close) = max(close) THEN min(close) ELSE favg(close ORDER BY ts) END AS px_avg_close,
        avg(volume) AS px_avg_volume
    FROM current_prices
    WHERE ts >= DATE '1978-01-01'
    GROUP BY ALL
), calendar AS (
    SELECT symbol, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM traded
    GROUP BY symbol
)
SELECT
    symbol,
    period,
    last_day(period) AS month_end,
    coalesce(n_days, 0) AS n_days,
    px_open, px_high, px_low, px_close, px_avg_close, px_avg_volume,
    (px_close / nullif(lag(px_close) OVER (PARTITION BY symbol ORDER BY period), 0) - 1) * 100 AS px_return_pct,
    (px_high - px_low) / nullif(px_low, 0) * 100 AS px_range_pct
FROM calendar
LEFT JOIN traded USING (symbol, period)
