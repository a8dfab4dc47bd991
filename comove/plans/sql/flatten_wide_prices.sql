WITH distinct_rows AS (
    SELECT DISTINCT * FROM prices_wide
), price_cells AS (
    UNPIVOT (SELECT ts, fetched_at, COLUMNS('^(open|high|low|close)_') FROM distinct_rows)
    ON COLUMNS(* EXCLUDE (ts, fetched_at)) INTO NAME label VALUE price
), volume_cells AS (
    UNPIVOT (SELECT ts, fetched_at, COLUMNS('^volume_') FROM distinct_rows)
    ON COLUMNS(* EXCLUDE (ts, fetched_at)) INTO NAME label VALUE volume
)
SELECT
    upper(substr(label, strpos(label, '_') + 1)) AS symbol,
    ts,
    fetched_at,
    max(price) FILTER (label LIKE 'open%') AS open,
    max(price) FILTER (label LIKE 'high%') AS high,
    max(price) FILTER (label LIKE 'low%') AS low,
    max(price) FILTER (label LIKE 'close%') AS close,
    max(volume) AS volume
FROM (FROM price_cells WHERE isfinite(price) UNION ALL BY NAME FROM volume_cells)
GROUP BY ALL
