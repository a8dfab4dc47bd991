-- with: aligned_months
WITH matches AS (
    SELECT this.pair_id, lag_months, this.indicator_change_pct AS x, later.px_return_pct AS y
    FROM (SELECT *, unnest(range(-12, 13))::INTEGER AS lag_months FROM aligned_months) AS this
    JOIN aligned_months AS later ON later.pair_id = this.pair_id AND later.period = this.period + to_months(lag_months)
    WHERE x IS NOT NULL AND y IS NOT NULL
), lags AS (
    SELECT pair_id, lag_months, count(*) AS n_months, corr(x, y) AS lag_corr
    FROM matches
    GROUP BY pair_id, lag_months
    HAVING count(*) >= 6 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT *, row_number() OVER strongest_first = 1 AS is_strongest
FROM lags
WINDOW strongest_first AS (PARTITION BY pair_id ORDER BY round(abs(lag_corr), 9) DESC, abs(lag_months), lag_months)
