-- with: numbered_runs, clean_prices, clean_indicators
-- The whole panel, built anew from the downloads that each run saw.
WITH seen_days AS (
    SELECT run_no, clean_prices.*
    FROM clean_prices
    JOIN numbered_runs ON fetched_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY run_no, symbol, ts ORDER BY fetched_at DESC) = 1
), seen_observations AS (
    SELECT run_no, clean_indicators.*
    FROM clean_indicators
    JOIN numbered_runs ON fetched_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY run_no, series_id, ts ORDER BY fetched_at DESC) = 1
), levels AS (
    SELECT
        run_no,
        series_id,
        date_trunc('month', ts)::DATE AS period,
        CASE WHEN min(value) = max(value) THEN min(value) ELSE favg(value ORDER BY ts) END AS indicator
    FROM seen_observations
    GROUP BY ALL
), traded AS (
    SELECT
        run_no,
        symbol,
        date_trunc('month', ts)::DATE AS period,
        arg_min(open, ts) AS px_open,
        max(high) AS px_high,
        min(low) AS px_low,
        arg_max(close, ts) AS px_close,
        favg(close ORDER BY ts) AS px_avg_close,
        avg(volume) AS px_avg_volume
    FROM seen_days
    WHERE ts >= DATE '1978-01-01'
    GROUP BY ALL
), calendar AS (
    SELECT run_no, symbol, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM traded
    GROUP BY run_no, symbol
), bars AS (
    SELECT
        *,
        (px_close / nullif(lag(px_close) OVER history, 0) - 1) * 100 AS px_return_pct,
        (px_high - px_low) / nullif(px_low, 0) * 100 AS px_range_pct
    FROM calendar
    LEFT JOIN traded USING (run_no, symbol, period)
    WINDOW history AS (PARTITION BY run_no, symbol ORDER BY period)
), derived AS (
    SELECT
        run_no, pair_id, period, indicator,
        px_open, px_high, px_low, px_close, px_avg_close, px_avg_volume, px_return_pct, px_range_pct,
        (indicator - avg(indicator) OVER pair) / nullif(stddev_samp(indicator) OVER pair, 0) AS indicator_z,
        (px_close - avg(px_close) OVER pair) / nullif(stddev_samp(px_close) OVER pair, 0) AS px_close_z,
        (indicator / nullif(lag(indicator) OVER recent, 0) - 1) * 100 AS indicator_change_pct,
        CASE WHEN regr_count(indicator, px_close) OVER recent >= 6
            THEN nullif(corr(indicator, px_close) OVER recent, 'NaN') END AS rolling_corr
    FROM series_pairs
    JOIN bars USING (symbol)
    JOIN levels USING (run_no, series_id, period)
    WINDOW
        pair AS (PARTITION BY run_no, pair_id),
        recent AS (PARTITION BY run_no, pair_id ORDER BY period ROWS 11 PRECEDING)
)
SELECT run_no, pair_id, period, round_even(COLUMNS(* EXCLUDE (run_no, pair_id, period)) * 1e4, 0) / 1e4 + 0.0
FROM derived
