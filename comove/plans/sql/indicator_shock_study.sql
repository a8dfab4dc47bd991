-- with: aligned_months
WITH shocks AS (
    SELECT DISTINCT
        series_id,
        symbol,
        period,
        px_close,
        CASE WHEN indicator_change_pct > 0 THEN 'rise' ELSE 'fall' END AS direction,
        unnest([1, 3, 6, 12]) AS horizon_months
    FROM aligned_months
    WHERE abs(round(indicator_change_pct, 4)) >= 5
), outcomes AS (
    SELECT shocks.*, (later.px_close / nullif(shocks.px_close, 0) - 1) * 100 AS outcome
    FROM shocks
    JOIN monthly_bars AS later
        ON later.symbol = shocks.symbol AND later.period = shocks.period + to_months(horizon_months)
)
SELECT
    series_id,
    direction,
    horizon_months,
    count(*) AS n_outcomes,
    count(DISTINCT symbol) AS n_symbols,
    avg(outcome) AS mean_return_pct,
    median(outcome) AS median_return_pct,
    count(*) FILTER (outcome > 0) / count(*) AS share_up
FROM outcomes
WHERE outcome IS NOT NULL
GROUP BY ALL
