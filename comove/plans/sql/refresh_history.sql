-- with: changes_by_run
SELECT *, rows_added + rows_changed > 0 AS needs_publish
FROM changes_by_run
WHERE run_id IS NOT NULL
