-- with: coverage_start, monthly_levels, current_prices
-- Each pair's bars are built from its own cut of the daily prices.
WITH cut_pairs AS (
    SELECT pair_id, series_id, symbol, unbroken_start AS cutoff FROM series_pairs JOIN coverage_start USING (series_id)
), traded AS (
    SELECT
        pair_id,
        date_trunc('month', ts)::DATE AS period,
        arg_min(open, ts) AS px_open,
        max(high) AS px_high,
        min(low) AS px_low,
        arg_max(close, ts) AS px_close,
        favg(close ORDER BY ts) AS px_avg_close,
        avg(volume) AS px_avg_volume
    FROM cut_pairs
    JOIN current_prices USING (symbol)
    WHERE ts >= cutoff
    GROUP BY ALL
), calendar AS (
    SELECT pair_id, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM traded
    GROUP BY pair_id
), bars AS (
    SELECT
        *,
        (px_close / nullif(lag(px_close) OVER (PARTITION BY pair_id ORDER BY period), 0) - 1) * 100 AS px_return_pct,
        (px_high - px_low) / nullif(px_low, 0) * 100 AS px_range_pct
    FROM calendar
    LEFT JOIN traded USING (pair_id, period)
), derived AS (
    SELECT
        pair_id, period, cutoff, indicator,
        px_open, px_high, px_low, px_close, px_avg_close, px_avg_volume, px_return_pct, px_range_pct,
        (indicator - avg(indicator) OVER pair) / nullif(stddev_samp(indicator) OVER pair, 0) AS indicator_z,
        (px_close - avg(px_close) OVER pair) / nullif(stddev_samp(px_close) OVER pair, 0) AS px_close_z,
        (indicator / nullif(lag(indicator) OVER recent, 0) - 1) * 100 AS indicator_change_pct,
        CASE WHEN regr_count(indicator, px_close) OVER recent >= 6
            THEN nullif(corr(indicator, px_close) OVER recent, 'NaN') END AS rolling_corr
    FROM cut_pairs
    JOIN bars USING (pair_id)
    JOIN monthly_levels USING (series_id, period)
    WINDOW pair AS (PARTITION BY pair_id), recent AS (PARTITION BY pair_id ORDER BY period ROWS 11 PRECEDING)
)
SELECT pair_id, period, cutoff, round_even(COLUMNS(* EXCLUDE (pair_id, period, cutoff)) * 1e4, 0) / 1e4 + 0.0
FROM derived
