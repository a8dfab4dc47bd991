-- with: panels_by_run
WITH old_panel AS (
    SELECT * EXCLUDE (run_no) FROM panels_by_run WHERE run_no = (SELECT count(*) FROM refresh_runs)
), new_panel AS (
    SELECT * EXCLUDE (run_no) FROM panels_by_run WHERE run_no = (SELECT count(*) + 1 FROM refresh_runs)
)
SELECT pair_id, period, 'removed' AS change_type, * EXCLUDE (pair_id, period)
FROM (FROM old_panel EXCEPT FROM new_panel)
UNION ALL
SELECT pair_id, period, 'added', * EXCLUDE (pair_id, period)
FROM (FROM new_panel EXCEPT FROM old_panel)
