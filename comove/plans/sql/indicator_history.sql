-- with: current_observations
SELECT series_id, ts, value AS indicator FROM current_observations
