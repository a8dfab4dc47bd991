-- with: current_observations
WITH dated AS (
    SELECT *, date_trunc('month', ts) AS period, count(*) OVER (PARTITION BY series_id, period) AS dates_in_month
    FROM current_observations
    WHERE ts >= DATE '1978-01-01'
), counts AS (
    SELECT
        series_id,
        frequency,
        count(ts) AS n_dates,
        count(ts) - count(value) AS n_missing,
        count(*) FILTER (day(ts) <> 1) AS n_off_first,
        count(DISTINCT period) FILTER (dates_in_month > 1) AS crowded_months,
        coalesce(date_diff('month', min(ts), max(ts)) + 1 - count(DISTINCT period), 0) AS absent_months
    FROM series_catalog
    FULL JOIN dated USING (series_id)
    GROUP BY ALL
)
SELECT *, n_dates > 0 AND n_missing + n_off_first + crowded_months + absent_months = 0 AS is_clean_monthly
FROM counts
