-- with: monthly_indicators, monthly_bars
WITH coupled AS (
    SELECT
        symbol,
        period,
        round_even(nullif(corr(indicator, px_close) OVER recent, 'NaN') * 1e4, 0) / 1e4 + 0.0 AS rolling_corr
    FROM monthly_bars
    JOIN monthly_indicators USING (period)
    WHERE series_id = 'HHMOOD'
    WINDOW recent AS (PARTITION BY symbol ORDER BY period ROWS 11 PRECEDING)
    QUALIFY regr_count(indicator, px_close) OVER recent >= 6 AND rolling_corr IS NOT NULL
)
SELECT
    period,
    side,
    row_number() OVER (PARTITION BY period, side ORDER BY toward * rolling_corr, symbol)::INTEGER AS place,
    symbol,
    rolling_corr,
    count(*) OVER (PARTITION BY period, side) AS n_symbols
FROM (SELECT *, unnest(['highest', 'lowest']) AS side, unnest([-1, 1]) AS toward FROM coupled)
QUALIFY place <= 10
