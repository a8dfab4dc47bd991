-- with: aligned_months
WITH used AS (
    SELECT pair_id, period, indicator AS x, ln(px_close) AS y
    FROM aligned_months
    WHERE indicator IS NOT NULL AND px_close > 0
), fitted AS (
    SELECT pair_id, count(*) AS n_months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM used
    GROUP BY pair_id
    HAVING count(*) >= 24 AND min(x) < max(x) AND min(y) < max(y)
), residuals AS (
    SELECT pair_id, period, y - intercept - slope * x AS residual FROM used JOIN fitted USING (pair_id)
), steps AS (
    SELECT
        this.pair_id,
        earlier.residual AS previous,
        this.residual - earlier.residual AS move,
        sum(move * previous) OVER pair / sum(previous * previous) OVER pair AS pull
    FROM residuals AS this
    JOIN residuals AS earlier ON earlier.pair_id = this.pair_id AND earlier.period = this.period - INTERVAL 1 MONTH
    WINDOW pair AS (PARTITION BY this.pair_id)
), sums AS (
    SELECT
        pair_id,
        count(*) AS n,
        min(pull) AS pull,
        sum(previous ^ 2) AS spread,
        sum((move - pull * previous) ^ 2) AS rss
    FROM steps
    GROUP BY pair_id
)
SELECT
    fitted.*,
    coalesce(n, 0) AS n_steps,
    CASE WHEN n >= 12 AND spread >= 1e-12 AND rss >= 1e-12 THEN pull END AS adjustment,
    CASE WHEN adjustment IS NOT NULL THEN pull / sqrt(rss / (n - 1) / spread) END AS t_stat
FROM fitted
LEFT JOIN sums USING (pair_id)
