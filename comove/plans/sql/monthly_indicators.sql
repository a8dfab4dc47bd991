-- with: monthly_levels
SELECT
    *,
    indicator - lag(indicator) OVER history AS diff,
    (indicator / nullif(lag(indicator) OVER history, 0) - 1) * 100 AS change_pct
FROM monthly_levels
WHERE period >= DATE '1978-01-01'
WINDOW history AS (PARTITION BY series_id ORDER BY period)
