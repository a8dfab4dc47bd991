-- with: response_observations
SELECT series_id, ts, value, fetched_at, response_id
FROM response_observations
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
