-- with: panels_by_run
WITH offers AS (
    SELECT run_no, lag(run_no) OVER (ORDER BY run_no) AS previous_no
    FROM (SELECT max(run_no) AS run_no FROM numbered_runs GROUP BY run_at ORDER BY run_at DESC LIMIT 3)
), offered AS (
    SELECT run_no, md5(string_agg(rest::VARCHAR ORDER BY rest)) AS content
    FROM (SELECT run_no, struct_pack(*COLUMNS(* EXCLUDE (run_no))) AS rest FROM panels_by_run)
    WHERE run_no IN (SELECT run_no FROM offers)
    GROUP BY run_no
), versions AS (
    SELECT offers.run_no, row_number() OVER (ORDER BY offers.run_no) AS version_no, count(*) OVER () AS newest
    FROM offers
    JOIN offered USING (run_no)
    LEFT JOIN offered AS earlier ON earlier.run_no = previous_no
    WHERE offered.content IS DISTINCT FROM earlier.content
)
SELECT
    version_no::INTEGER AS version_no,
    pair_id,
    strftime(period, '%Y-%m') AS month_label,
    version_no = newest AS is_current,
    panels_by_run.* EXCLUDE (run_no, pair_id, period)
FROM panels_by_run JOIN versions USING (run_no)
WHERE version_no > newest - 2
