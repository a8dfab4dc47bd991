-- with: price_file_lines, response_observations
WITH rejected_whole (feed, download_id, body, fetched_at) AS (
    SELECT 'prices', file_id, body, fetched_at FROM price_file_headers WHERE NOT is_sound
    UNION ALL
    SELECT 'indicators', response_id, body, fetched_at FROM response_bodies WHERE NOT is_sound
)
SELECT feed, download_id, 0 AS item_no, CASE WHEN body <> '' THEN 'bad_body' ELSE 'empty_body' END AS reason, fetched_at
FROM rejected_whole
UNION ALL
SELECT 'prices', file_id, line_no::INTEGER, reason, fetched_at FROM price_file_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'indicators', response_id, place::INTEGER, reason, fetched_at FROM response_observations WHERE reason IS NOT NULL
