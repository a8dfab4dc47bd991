-- with: price_history
SELECT symbol, measure, count(*) - count(value) AS n_missing
FROM price_history
UNPIVOT INCLUDE NULLS (value FOR measure IN (open, high, low, close, volume))
GROUP BY ALL
