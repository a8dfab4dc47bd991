-- with: correlation_bands
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY pair_id ORDER BY period)
            - row_number() OVER (PARTITION BY pair_id, band ORDER BY period) AS spell,
        period = max(period) OVER (PARTITION BY pair_id) AS is_last
    FROM correlation_bands
)
SELECT
    pair_id,
    min(period) AS first_period,
    max(period) AS last_period,
    band,
    count(*) AS n_months,
    min(rolling_corr) AS min_corr,
    max(rolling_corr) AS max_corr,
    bool_or(is_last) AS is_ongoing
FROM numbered
WHERE band IS NOT NULL
GROUP BY pair_id, band, spell
