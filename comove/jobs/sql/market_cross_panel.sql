-- with: monthly_indicators, monthly_bars
WITH derived AS (
    SELECT
        series_id, symbol, period, market_id,
        (indicator - avg(indicator) OVER pair) / nullif(stddev_samp(indicator) OVER pair, 0) AS indicator_z,
        (px_close - avg(px_close) OVER pair) / nullif(stddev_samp(px_close) OVER pair, 0) AS px_close_z,
        CASE WHEN regr_count(indicator, px_close) OVER recent >= 6
            THEN nullif(corr(indicator, px_close) OVER recent, 'NaN') END AS rolling_corr
    FROM series_catalog
    JOIN instruments USING (market_id)
    JOIN monthly_bars USING (symbol)
    JOIN monthly_indicators USING (series_id, period)
    WINDOW
        pair AS (PARTITION BY series_id, symbol),
        recent AS (PARTITION BY series_id, symbol ORDER BY period ROWS 11 PRECEDING)
)
SELECT series_id, symbol, period, market_id, round_even(COLUMNS('_z$|_corr$') * 1e4, 0) / 1e4 + 0.0
FROM derived
