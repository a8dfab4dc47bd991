-- with: current_observations
-- The mean of equal values is taken as that value, which a floating-point sum does not always give.
SELECT
    series_id,
    date_trunc('month', ts)::DATE AS period,
    count(value) AS n_values,
    CASE WHEN min(value) = max(value) THEN min(value) ELSE favg(value ORDER BY ts) END AS indicator
FROM current_observations
GROUP BY ALL
