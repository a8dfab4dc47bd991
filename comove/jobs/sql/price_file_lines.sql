-- with: price_file_headers
-- The data lines of the sound files, with the reason for which each is rejected, if any.
WITH numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS cells
    FROM price_file_headers
    WHERE is_sound
)
SELECT
    file_id, fetched_at, metrics, symbols, line_no, cells,
    CASE
        WHEN len(cells) <> len(metrics) THEN 'bad_width'
        WHEN NOT regexp_full_match(cells[1], '\d{4}-\d{2}-\d{2}')
            OR NOT coalesce(try_cast(cells[1] AS DATE) >= DATE '0001-01-01', false) THEN 'bad_date'
        WHEN len(list_filter(
            cells[2:],
            lambda cell: cell NOT IN ('', 'nan', 'inf', '-inf') AND NOT (
                regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
            )
        )) > 0 THEN 'bad_value'
    END AS reason
FROM numbered
JOIN price_file_headers USING (file_id)
WHERE line_no > 3 AND cells <> ['']
