-- with: monthly_indicators, monthly_bars
WITH candidates AS (
    SELECT symbol, series_id, count(*) AS n_months, corr(px_return_pct, change_pct) AS swing_corr
    FROM instruments
    JOIN series_catalog USING (market_id)
    JOIN monthly_bars USING (symbol)
    JOIN monthly_indicators USING (series_id, period)
    WHERE px_return_pct IS NOT NULL AND change_pct IS NOT NULL
    GROUP BY symbol, series_id
    HAVING count(*) >= 12 AND min(px_return_pct) < max(px_return_pct) AND min(change_pct) < max(change_pct)
)
SELECT symbol, (row_number() OVER strongest_first)::INTEGER AS place, series_id, n_months, swing_corr
FROM candidates
WINDOW strongest_first AS (PARTITION BY symbol ORDER BY round(abs(swing_corr), 9) DESC, series_id)
QUALIFY place <= 5
