-- The range that each distinct request gives each chart.
SELECT DISTINCT
    request_id,
    pair_id,
    chart,
    CASE WHEN sync_all THEN global_range.first_month ELSE own_range.first_month END AS first_month,
    CASE WHEN sync_all THEN global_range.last_month ELSE own_range.last_month END AS last_month
FROM (
    SELECT
        *,
        unnest(['zscore', 'correlation', 'change']) AS chart,
        unnest([z_range, corr_range, pct_range]) AS own_range
    FROM view_requests
)
