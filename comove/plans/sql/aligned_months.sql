-- with: monthly_indicators, monthly_bars
SELECT
    pair_id, period, series_id, symbol, indicator,
    px_open, px_high, px_low, px_close, px_avg_close, px_avg_volume, px_return_pct, px_range_pct,
    (indicator / nullif(lag(indicator) OVER history, 0) - 1) * 100 AS indicator_change_pct
FROM series_pairs
JOIN monthly_indicators USING (series_id)
JOIN monthly_bars USING (symbol, period)
WINDOW history AS (PARTITION BY pair_id ORDER BY period)
