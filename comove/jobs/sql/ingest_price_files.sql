-- with: price_file_lines
WITH filled_cells AS (
    SELECT *
    FROM (
        SELECT
            file_id, fetched_at, line_no,
            try_cast(cells[1] AS DATE) AS ts,
            unnest(metrics[2:]) AS metric,
            unnest(symbols[2:]) AS symbol,
            unnest(cells[2:]) AS cell
        FROM price_file_lines
        WHERE reason IS NULL
    )
    WHERE cell NOT IN ('', 'nan', 'inf', '-inf')
), candidates AS (
    SELECT
        symbol,
        ts,
        max(try_cast(cell AS DOUBLE)) FILTER (metric = 'Open') AS open,
        max(try_cast(cell AS DOUBLE)) FILTER (metric = 'High') AS high,
        max(try_cast(cell AS DOUBLE)) FILTER (metric = 'Low') AS low,
        max(try_cast(cell AS DOUBLE)) FILTER (metric = 'Close') AS close,
        max(try_cast(trunc(try_cast(cell AS DECIMAL(38, 18))) AS BIGINT)) FILTER (metric = 'Volume') AS volume,
        fetched_at, file_id, line_no
    FROM filled_cells
    GROUP BY ALL
)
SELECT * EXCLUDE (line_no)
FROM candidates
WHERE coalesce(open, high, low, close, volume) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
