-- with: aligned_months
SELECT
    pair_id,
    count(*) AS n_months,
    strftime(min(period), '%Y-%m') AS first_month,
    strftime(max(period), '%Y-%m') AS last_month,
    list(strftime(period, '%Y-%m') ORDER BY period) AS month_labels
FROM aligned_months
GROUP BY pair_id
