-- with: panels_by_run
WITH preceding_panel AS (
    SELECT * REPLACE (run_no + 1 AS run_no) FROM panels_by_run
), differing AS (
    FROM panels_by_run EXCEPT FROM preceding_panel
)
SELECT
    run_id,
    pair_id,
    count(*) AS n_rows,
    max(period) AS last_period,
    count(*) FILTER (preceding_panel.period IS NULL) AS rows_added,
    count(*) FILTER (preceding_panel.period IS NOT NULL AND differing.period IS NOT NULL) AS rows_changed
FROM panels_by_run
JOIN numbered_runs USING (run_no)
LEFT JOIN preceding_panel USING (run_no, pair_id, period)
LEFT JOIN differing USING (run_no, pair_id, period)
GROUP BY ALL
