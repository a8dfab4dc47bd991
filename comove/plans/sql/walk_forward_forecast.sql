-- with: aligned_months
WITH examples AS (
    SELECT this.pair_id, this.period, earlier.indicator_change_pct AS x, this.px_return_pct AS y
    FROM aligned_months AS this
    JOIN aligned_months AS earlier ON earlier.pair_id = this.pair_id AND earlier.period = this.period - INTERVAL 1 MONTH
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    this.pair_id,
    this.period,
    count(*) AS n_history,
    this.y AS actual_return_pct,
    avg(past.y) AS baseline_return_pct,
    CASE
        WHEN min(past.x) = max(past.x) THEN avg(past.y)
        ELSE regr_intercept(past.y, past.x) + regr_slope(past.y, past.x) * this.x
    END AS predicted_return_pct
FROM examples AS this
JOIN examples AS past ON past.pair_id = this.pair_id AND past.period < this.period
GROUP BY this.pair_id, this.period, this.x, this.y
HAVING count(*) >= 12
