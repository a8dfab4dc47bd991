-- with: panel
WITH figures AS (
    SELECT
        pair_id,
        period,
        indicator,
        indicator - lag(indicator) OVER history AS indicator_diff,
        px_close,
        px_return_pct,
        rolling_corr,
        indicator_change_pct,
        indicator_change_pct - lag(indicator_change_pct) OVER history AS change_diff
    FROM panel
    WINDOW history AS (PARTITION BY pair_id ORDER BY period)
    QUALIFY lead(period) OVER history IS NULL
)
SELECT
    *,
    printf('%.1f', indicator) AS indicator_label,
    printf('%.1f vs last month', indicator_diff) AS indicator_diff_label,
    CASE WHEN px_close < 0 THEN '-' ELSE '' END
        || format('{:,}', printf('%.0f', abs(px_close))::HUGEINT) AS px_close_label,
    printf('%.1f%% this month', px_return_pct) AS px_return_pct_label,
    printf('%.2f', rolling_corr) AS rolling_corr_label,
    printf('%.1f%%', indicator_change_pct) AS indicator_change_pct_label,
    printf('%.1f vs last month', change_diff) AS change_diff_label
FROM figures
