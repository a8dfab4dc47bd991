-- with: aligned_months
WITH quoted AS (
    SELECT *, px_close >= max(px_close) OVER (PARTITION BY pair_id ORDER BY period) AS is_peak
    FROM aligned_months
    WHERE px_close > 0
), peaks AS (
    SELECT *, lead(period) OVER (PARTITION BY pair_id ORDER BY period) AS recovery_period FROM quoted WHERE is_peak
)
SELECT
    peaks.pair_id,
    peaks.period AS peak_period,
    below.period AS trough_period,
    recovery_period,
    (below.px_close / peaks.px_close - 1) * 100 AS depth_pct,
    (below.indicator / nullif(peaks.indicator, 0) - 1) * 100 AS indicator_move_pct
FROM (SELECT * FROM quoted WHERE NOT is_peak) AS below
ASOF JOIN peaks ON below.pair_id = peaks.pair_id AND below.period > peaks.period
QUALIFY row_number() OVER (PARTITION BY peaks.pair_id, peaks.period ORDER BY below.px_close, below.period) = 1
    AND round(depth_pct, 4) <= -10
