-- Each distinct file's lines, the metric and symbol of each column, and whether that header is sound.
WITH split AS (
    SELECT
        *,
        string_split_regex(body, '\r?\n') AS lines,
        string_split(lines[1], ',') AS upper_line,
        string_split(lines[2], ',') AS lower_line
    FROM (SELECT DISTINCT * FROM price_files)
), ordered AS (
    SELECT
        *,
        CASE WHEN upper_line[1] = 'Ticker' THEN lower_line ELSE upper_line END AS metrics,
        CASE WHEN upper_line[1] = 'Ticker' THEN upper_line ELSE lower_line END AS symbols
    FROM split
)
SELECT
    file_id, fetched_at, body, lines, metrics, symbols,
    coalesce(
        metrics[1] = 'Price'
        AND symbols[1] = 'Ticker'
        AND len(metrics) = len(symbols)
        AND list_unique(list_zip(metrics[2:], symbols[2:])) = len(metrics) - 1,
        false
    ) AS is_sound
FROM ordered
