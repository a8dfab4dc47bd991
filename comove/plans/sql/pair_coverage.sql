-- with: aligned_months
WITH joined AS (
    SELECT pair_id, count(*) AS n FROM aligned_months GROUP BY pair_id
), series AS (
    SELECT series_id, count(*) AS n, max(period) AS last_indicator FROM monthly_indicators GROUP BY series_id
), symbols AS (
    SELECT symbol, count(*) AS n, max(period) AS last_price FROM monthly_bars GROUP BY symbol
)
SELECT
    pair_id,
    coalesce(joined.n, 0) AS n_joined,
    coalesce(series.n, 0) - n_joined AS n_indicator_only,
    coalesce(symbols.n, 0) - n_joined AS n_price_only,
    last_indicator,
    last_price,
    CASE
        WHEN series.n IS NULL THEN 'no_indicator'
        WHEN symbols.n IS NULL THEN 'no_prices'
        WHEN joined.n IS NULL THEN 'no_overlap'
        WHEN last_indicator < last_price THEN 'indicator_behind'
        WHEN last_price < last_indicator THEN 'prices_behind'
        ELSE 'level'
    END AS status
FROM series_pairs
LEFT JOIN joined USING (pair_id)
LEFT JOIN series USING (series_id)
LEFT JOIN symbols USING (symbol)
