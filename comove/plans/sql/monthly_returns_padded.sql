-- with: monthly_bars
SELECT
    bar.symbol,
    bar.period,
    bar.px_close,
    bar.px_return_pct,
    quoted.px_close AS padded_close,
    date_diff('month', quoted.period, bar.period)::INTEGER AS months_stale,
    (quoted.px_close / nullif(lag(quoted.px_close) OVER history, 0) - 1) * 100 AS padded_return_pct
FROM monthly_bars AS bar
ASOF LEFT JOIN (SELECT * FROM monthly_bars WHERE px_close IS NOT NULL) AS quoted
    ON bar.symbol = quoted.symbol AND bar.period >= quoted.period
WINDOW history AS (PARTITION BY bar.symbol ORDER BY bar.period)
