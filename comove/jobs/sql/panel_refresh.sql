-- with: changes_by_run
SELECT
    pair_id,
    CASE
        WHEN rows_added = n_rows THEN 'new'
        WHEN rows_added + rows_changed = 0 THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    n_rows - rows_added AS rows_before,
    n_rows AS rows_after,
    rows_added,
    rows_changed
FROM changes_by_run
WHERE run_id IS NULL
