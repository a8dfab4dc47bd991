-- with: dashboard_views
SELECT
    request_id,
    chart,
    count(month_label) AS n_months,
    min(month_label) AS first_month,
    max(month_label) AS last_month,
    CASE WHEN chart = 'correlation' THEN -1 ELSE least(min(trace_1), min(trace_2)) END AS axis_min,
    CASE WHEN chart = 'correlation' THEN 1 ELSE greatest(max(trace_1), max(trace_2)) END AS axis_max
FROM chart_ranges
LEFT JOIN dashboard_views USING (request_id, chart)
GROUP BY request_id, chart
