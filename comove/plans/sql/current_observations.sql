-- with: clean_indicators
SELECT *
FROM clean_indicators
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY fetched_at DESC) = 1
