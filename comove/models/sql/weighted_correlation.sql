-- with: aligned_months
-- Every row meets all earlier ones. Levels are taken from the row's own, which keeps constant stretches exact.
WITH used AS (
    SELECT pair_id, period, indicator, px_close, row_number() OVER (PARTITION BY pair_id ORDER BY period) AS place
    FROM aligned_months
    WHERE indicator IS NOT NULL AND px_close IS NOT NULL
), weighed AS (
    SELECT
        this.*,
        power(11 / 13, this.place - past.place) AS w,
        past.indicator - this.indicator AS x,
        past.px_close - this.px_close AS y
    FROM used AS this
    JOIN used AS past ON past.pair_id = this.pair_id AND past.place <= this.place
), moments AS (
    SELECT
        pair_id, period, place, indicator, px_close,
        sum(w * x) / sum(w) AS mean_x,
        sum(w * y) / sum(w) AS mean_y,
        sum(w * x * x) / sum(w) - mean_x * mean_x AS var_x,
        sum(w * y * y) / sum(w) - mean_y * mean_y AS var_y,
        sum(w * x * y) / sum(w) - mean_x * mean_y AS covariance
    FROM weighed
    GROUP BY pair_id, period, place, indicator, px_close
)
SELECT
    pair_id,
    period,
    indicator + mean_x AS indicator_mean,
    px_close + mean_y AS px_close_mean,
    CASE WHEN place > 5 AND var_x > 0 AND var_y > 0 THEN covariance / sqrt(var_x * var_y) END AS weighted_corr
FROM moments
