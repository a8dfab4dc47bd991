-- Every distinct download of an observation, with NaN and infinities as null.
SELECT DISTINCT series_id, ts, CASE WHEN isfinite(value) THEN value END AS value, fetched_at
FROM indicators
