-- with: aligned_with_next_return
WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY pair_id) AS n,
        rank() OVER (PARTITION BY pair_id ORDER BY round(indicator, 6)) - 1 AS n_lower
    FROM aligned_with_next_return
    WHERE indicator IS NOT NULL
)
SELECT
    pair_id,
    (1 + 5 * n_lower // n)::INTEGER AS quintile,
    count(*) AS n_months,
    avg(indicator) AS mean_indicator,
    avg(next_return_pct) AS mean_next_return_pct,
    count(*) FILTER (next_return_pct > 0) / count(*) AS share_up
FROM ranked
WHERE n >= 12
GROUP BY ALL
