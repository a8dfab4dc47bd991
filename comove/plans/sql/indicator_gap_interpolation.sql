-- with: monthly_levels
WITH observed AS (
    SELECT * FROM monthly_levels WHERE indicator IS NOT NULL
), calendar AS (
    SELECT series_id, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM observed
    GROUP BY series_id
)
SELECT
    calendar.series_id,
    calendar.period,
    earlier.indicator + (later.indicator - earlier.indicator) * date_diff('month', earlier.period, calendar.period)
        / greatest(date_diff('month', earlier.period, later.period), 1) AS indicator,
    earlier.period < calendar.period AS is_filled,
    greatest(date_diff('month', earlier.period, later.period) - 1, 0)::INTEGER AS gap_months
FROM calendar
ASOF JOIN observed AS earlier ON calendar.series_id = earlier.series_id AND calendar.period >= earlier.period
ASOF JOIN observed AS later ON calendar.series_id = later.series_id AND calendar.period <= later.period
