-- with: aligned_months
WITH scored AS (
    SELECT
        pair_id,
        period,
        count(indicator) OVER so_far AS n_indicator,
        count(px_close) OVER so_far AS n_close,
        (indicator - avg(indicator) OVER so_far) / nullif(stddev_samp(indicator) OVER so_far, 0) AS indicator_z,
        (px_close - avg(px_close) OVER so_far) / nullif(stddev_samp(px_close) OVER so_far, 0) AS px_close_z
    FROM aligned_months
    WINDOW so_far AS (PARTITION BY pair_id ORDER BY period)
)
SELECT pair_id, period, n_indicator, n_close, round_even(COLUMNS('_z$') * 1e4, 0) / 1e4 + 0.0
FROM scored
