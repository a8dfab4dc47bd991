-- with: correlation_bands
SELECT
    period,
    CASE grouping(market_id, sector) WHEN 0 THEN 'sector' WHEN 1 THEN 'market' ELSE 'all' END AS scope,
    market_id,
    sector,
    count(*) AS n_pairs,
    count(*) FILTER (band = 'positive') AS n_positive,
    count(*) FILTER (band = 'decoupled') AS n_decoupled,
    count(*) FILTER (band = 'inverse') AS n_inverse,
    median(rolling_corr) AS median_corr
FROM correlation_bands
JOIN series_pairs USING (pair_id)
LEFT JOIN instruments USING (symbol)
WHERE rolling_corr IS NOT NULL
GROUP BY period, ROLLUP (market_id, sector)
