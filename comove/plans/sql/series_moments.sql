-- with: aligned_months
SELECT pair_id, measure, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM aligned_months
UNPIVOT INCLUDE NULLS (value FOR measure IN (indicator, px_close))
GROUP BY ALL
