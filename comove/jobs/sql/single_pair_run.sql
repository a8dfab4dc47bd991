-- with: headline_pair as series_pairs, changes_by_run, dashboard_metric_cards
WITH months AS (
    SELECT strftime(period, '%Y-%m') AS month_label, row_number() OVER (ORDER BY period DESC) AS age, * FROM panel
), figures AS (
    FROM months UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(* EXCLUDE (month_label, age, pair_id, period))))
), traces (section, item) AS (
    VALUES ('zscore', 'indicator_z'), ('zscore', 'px_close_z'), ('correlation', 'rolling_corr'),
           ('change', 'px_return_pct'), ('change', 'indicator_change_pct')
), cards AS (
    FROM dashboard_metric_cards UNPIVOT INCLUDE NULLS ((value, label) FOR item IN (
        (indicator, indicator_label) AS indicator,
        (indicator_diff, indicator_diff_label) AS indicator_diff,
        (px_close, px_close_label) AS px_close,
        (px_return_pct, px_return_pct_label) AS px_return_pct,
        (rolling_corr, rolling_corr_label) AS rolling_corr,
        (indicator_change_pct, indicator_change_pct_label) AS indicator_change_pct,
        (change_diff, change_diff_label) AS change_diff
    ))
)
SELECT 'card' AS section, item, strftime(period, '%Y-%m') AS month_label, value, label FROM cards
UNION ALL
SELECT section, item, month_label, value, NULL FROM figures JOIN traces USING (item)
UNION ALL
SELECT 'table', item, month_label, value, NULL FROM figures WHERE age <= 20
UNION ALL
SELECT 'refresh', 'first', NULL, NULL, if(count(*) > 0, 'published', 'skipped')
FROM changes_by_run
WHERE run_id IS NULL AND rows_added + rows_changed > 0
UNION ALL
SELECT 'refresh', 'second', NULL, NULL, 'skipped'
