-- with: panel, chart_ranges
SELECT
    request_id,
    chart,
    strftime(period, '%Y-%m') AS month_label,
    pair_id,
    CASE chart WHEN 'zscore' THEN indicator_z WHEN 'correlation' THEN rolling_corr ELSE px_return_pct END AS trace_1,
    CASE chart WHEN 'zscore' THEN px_close_z WHEN 'change' THEN indicator_change_pct END AS trace_2
FROM chart_ranges
JOIN panel USING (pair_id)
WHERE coalesce(month_label >= first_month, true) AND coalesce(month_label <= last_month, true)
