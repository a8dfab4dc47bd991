-- with: aligned_months
WITH derived AS (
    SELECT
        * EXCLUDE (series_id, symbol, indicator_change_pct),
        (indicator - avg(indicator) OVER pair) / nullif(stddev_samp(indicator) OVER pair, 0) AS indicator_z,
        (px_close - avg(px_close) OVER pair) / nullif(stddev_samp(px_close) OVER pair, 0) AS px_close_z,
        indicator_change_pct,
        CASE WHEN regr_count(indicator, px_close) OVER recent >= 6
            THEN nullif(corr(indicator, px_close) OVER recent, 'NaN') END AS rolling_corr
    FROM aligned_months
    WINDOW pair AS (PARTITION BY pair_id), recent AS (PARTITION BY pair_id ORDER BY period ROWS 11 PRECEDING)
)
SELECT pair_id, period, round_even(COLUMNS(* EXCLUDE (pair_id, period)) * 1e4, 0) / 1e4 + 0.0
FROM derived
