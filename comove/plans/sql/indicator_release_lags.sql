-- with: clean_indicators
WITH watched AS (
    SELECT series_id, min(fetched_at)::DATE AS since FROM clean_indicators GROUP BY series_id
), releases AS (
    SELECT series_id, min(fetched_at)::DATE - last_day(ts) AS lag_days
    FROM clean_indicators
    JOIN watched USING (series_id)
    WHERE value IS NOT NULL AND last_day(ts) >= since
    GROUP BY series_id, last_day(ts)
)
SELECT
    series_id,
    count(*) AS n_releases,
    min(lag_days)::INTEGER AS min_lag_days,
    avg(lag_days) AS mean_lag_days,
    max(lag_days)::INTEGER AS max_lag_days
FROM releases
GROUP BY series_id
