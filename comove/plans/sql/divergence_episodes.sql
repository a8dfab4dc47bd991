-- with: panel
WITH gaps AS (
    SELECT
        pair_id,
        period,
        round(px_close_z - indicator_z, 4) AS gap,
        CASE WHEN gap >= 2 THEN 'price_above' WHEN gap <= -2 THEN 'indicator_above' END AS direction
    FROM panel
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY pair_id ORDER BY period)
            - row_number() OVER (PARTITION BY pair_id, direction ORDER BY period) AS episode,
        period = max(period) OVER (PARTITION BY pair_id) AS is_last
    FROM gaps
)
SELECT
    pair_id,
    min(period) AS first_period,
    max(period) AS last_period,
    direction,
    count(*) AS n_months,
    first(gap ORDER BY abs(gap) DESC) AS peak_gap,
    first(period ORDER BY abs(gap) DESC, period) AS peak_period,
    bool_or(is_last) AS is_ongoing
FROM numbered
WHERE direction IS NOT NULL
GROUP BY pair_id, direction, episode
