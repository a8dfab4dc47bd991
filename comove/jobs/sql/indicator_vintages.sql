-- with: clean_indicators
WITH starts AS (
    SELECT *
    FROM clean_indicators
    WINDOW downloads AS (PARTITION BY series_id, ts ORDER BY fetched_at)
    QUALIFY row_number() OVER downloads = 1 OR value IS DISTINCT FROM lag(value) OVER downloads
)
SELECT
    series_id,
    ts,
    (row_number() OVER versions)::INTEGER AS version_no,
    value,
    fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY series_id, ts ORDER BY fetched_at)
