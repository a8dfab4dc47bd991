-- with: monthly_indicators, monthly_bars
WITH symbols AS (
    SELECT
        market_id,
        period,
        count(*) AS n_symbols,
        avg((round(px_return_pct, 4) > 0)::INTEGER) AS symbols_rising,
        median(px_return_pct) AS median_return_pct
    FROM monthly_bars
    JOIN instruments USING (symbol)
    WHERE px_return_pct IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT
        market_id,
        period,
        count(*) AS n_series,
        avg((round(change_pct, 4) > 0)::INTEGER) AS series_rising,
        median(change_pct) AS median_change_pct
    FROM monthly_indicators
    JOIN series_catalog USING (series_id)
    WHERE change_pct IS NOT NULL
    GROUP BY ALL
)
SELECT market_id, period, n_symbols, n_series, symbols_rising, series_rising, median_return_pct, median_change_pct
FROM symbols
JOIN series USING (market_id, period)
