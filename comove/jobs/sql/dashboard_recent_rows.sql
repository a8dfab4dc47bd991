-- with: panel
WITH kept AS (
    SELECT request_id, strftime(period, '%Y-%m') AS month_label, panel.*
    FROM (SELECT DISTINCT * FROM view_requests)
    JOIN panel USING (pair_id)
    WHERE NOT coalesce(sync_all, false)
        OR (
            coalesce(month_label >= global_range.first_month, true)
            AND coalesce(month_label <= global_range.last_month, true)
        )
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY period DESC) <= 20
)
SELECT
    request_id,
    month_label,
    pair_id,
    row_number() OVER (PARTITION BY request_id ORDER BY period)::INTEGER AS row_no,
    * EXCLUDE (request_id, month_label, pair_id, period)
FROM kept
