-- with: clean_prices, clean_indicators
WITH deliveries AS (
    SELECT 'prices' AS feed, fetched_at::DATE AS fetch_day, ts, close AS value FROM clean_prices
    UNION ALL
    SELECT 'indicators', fetched_at::DATE, ts, value FROM clean_indicators
)
SELECT
    feed,
    fetch_day,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    count(*) FILTER (fetch_day - ts > 90) AS n_backfill,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM deliveries
GROUP BY ALL
