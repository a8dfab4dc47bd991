-- The refreshes in time order, followed by one without an id that sees every download.
SELECT run_id, run_at, row_number() OVER (ORDER BY run_at, run_id) AS run_no
FROM (SELECT run_id, run_at FROM refresh_runs UNION ALL SELECT NULL, TIMESTAMP 'infinity')
