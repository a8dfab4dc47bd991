-- with: current_observations
WITH spans AS (
    SELECT
        series_id,
        min(ts) AS first_ts,
        max(ts) AS last_ts,
        count(*) AS n_dates,
        count(*) FILTER (value IS NULL) AS n_missing,
        count(*) FILTER (value IS NULL AND ts >= DATE '1978-01-01') AS n_missing_since_cutoff,
        max(ts) FILTER (value IS NULL) AS last_missing
    FROM current_observations
    GROUP BY series_id
), covered AS (
    SELECT series_id, min(ts) AS coverage_start
    FROM current_observations
    JOIN spans USING (series_id)
    WHERE last_missing IS NULL OR ts > last_missing
    GROUP BY series_id
), whole_months AS (
    SELECT series_id, date_trunc('month', ts)::DATE AS period
    FROM current_observations
    GROUP BY series_id, period
    HAVING count(value) = count(*)
), unbroken AS (
    SELECT series_id, min(period) AS unbroken_start
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS n_from_here FROM whole_months)
    JOIN spans USING (series_id)
    WHERE n_from_here = date_diff('month', period, last_ts) + 1
    GROUP BY series_id
)
SELECT * EXCLUDE (last_missing)
FROM spans
LEFT JOIN covered USING (series_id)
LEFT JOIN unbroken USING (series_id)
