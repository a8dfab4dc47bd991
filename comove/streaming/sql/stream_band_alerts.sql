-- with: correlation_bands
SELECT
    pair_id,
    period,
    band,
    lag(band) OVER history AS previous_band,
    lag(period) OVER history AS previous_period,
    rolling_corr
FROM correlation_bands
WHERE band IS NOT NULL
WINDOW history AS (PARTITION BY pair_id ORDER BY period)
QUALIFY band <> previous_band
