WITH downloads AS (
    SELECT feed, name, ts, fetched_at, count(*) AS copies
    FROM (
        SELECT 'prices' AS feed, symbol AS name, ts, fetched_at FROM prices
        UNION ALL
        SELECT 'indicators', series_id, ts, fetched_at FROM indicators
    )
    GROUP BY ALL
), horizon AS (
    SELECT min(run_at) FROM (SELECT DISTINCT run_at FROM refresh_runs ORDER BY run_at DESC LIMIT 4)
), judged AS (
    SELECT *, coalesce(lead(fetched_at) OVER history <= (FROM horizon), false) AS is_expired
    FROM downloads
    WINDOW history AS (PARTITION BY feed, name, ts ORDER BY fetched_at)
)
SELECT
    feed,
    name,
    sum(copies)::BIGINT AS n_rows,
    sum(copies - 1)::BIGINT AS n_repeats,
    count(*) FILTER (is_expired) AS n_expired,
    count(*) FILTER (NOT is_expired) AS n_kept,
    min(fetched_at) FILTER (NOT is_expired) AS oldest_kept_at
FROM judged
GROUP BY ALL
