-- with: response_bodies
-- The observations of the sound responses, with the reason for which each is rejected, if any.
WITH items AS (
    SELECT
        response_id, series_id, fetched_at,
        generate_subscripts(observations, 1) AS place,
        unnest(observations) AS item
    FROM response_bodies
    WHERE is_sound
), texts AS (
    SELECT *, item ->> '$.date' AS date_text, nullif(nullif(item ->> '$.value', '.'), '') AS value_text FROM items
)
SELECT
    series_id,
    try_cast(date_text AS DATE) AS ts,
    try_cast(value_text AS DOUBLE) AS value,
    fetched_at,
    response_id,
    place,
    CASE
        WHEN NOT coalesce(regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND ts >= DATE '0001-01-01', false)
            THEN 'bad_date'
        WHEN value_text IS NOT NULL AND NOT (
            regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND coalesce(isfinite(value), false)
        ) THEN 'bad_value'
    END AS reason
FROM texts
