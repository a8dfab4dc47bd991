-- with: ingest_price_files, current_prices
WITH compared AS (
    SELECT
        symbol,
        ts,
        CASE
            WHEN known.ts IS NULL THEN 'new'
            WHEN incoming.volume IS NOT DISTINCT FROM known.volume
                AND (abs(incoming.open - known.open) < 0.00005 OR coalesce(incoming.open, known.open) IS NULL)
                AND (abs(incoming.high - known.high) < 0.00005 OR coalesce(incoming.high, known.high) IS NULL)
                AND (abs(incoming.low - known.low) < 0.00005 OR coalesce(incoming.low, known.low) IS NULL)
                AND (abs(incoming.close - known.close) < 0.00005 OR coalesce(incoming.close, known.close) IS NULL)
                THEN 'same'
            ELSE 'conflict'
        END AS outcome
    FROM ingest_price_files AS incoming
    LEFT JOIN current_prices AS known USING (symbol, ts)
)
SELECT
    symbol,
    count(*) AS n_incoming,
    count(*) FILTER (outcome = 'new') AS n_new,
    count(*) FILTER (outcome = 'same') AS n_same,
    count(*) FILTER (outcome = 'conflict') AS n_conflict,
    min(ts) FILTER (outcome = 'conflict') AS first_conflict,
    max(ts) FILTER (outcome = 'conflict') AS last_conflict
FROM compared
GROUP BY symbol
