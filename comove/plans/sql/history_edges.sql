-- with: current_prices, current_observations
WITH histories AS (
    SELECT 'prices' AS feed, symbol AS name, ts, close AS value FROM current_prices
    UNION ALL
    SELECT 'indicators', series_id, ts, value FROM current_observations
), numbered AS (
    SELECT *, 'head' AS edge, row_number() OVER (PARTITION BY feed, name ORDER BY ts) AS place FROM histories
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY feed, name ORDER BY ts DESC) FROM histories
)
SELECT feed, name, edge, place::INTEGER AS place, ts, value
FROM numbered
WHERE place <= 10
