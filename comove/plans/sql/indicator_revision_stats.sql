-- with: current_observations
WITH first_values AS (
    SELECT series_id, ts, first(value ORDER BY fetched_at) AS first_value
    FROM clean_indicators
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    series_id,
    count(*) AS n_observations,
    count(*) FILTER (value IS NULL) AS n_withdrawn,
    count(*) FILTER (value > first_value) AS n_raised,
    count(*) FILTER (value < first_value) AS n_lowered,
    avg(abs(value - first_value)) FILTER (value <> first_value) AS mean_revision,
    max(abs(value - first_value)) FILTER (value <> first_value) AS max_revision
FROM first_values
JOIN current_observations USING (series_id, ts)
GROUP BY series_id
