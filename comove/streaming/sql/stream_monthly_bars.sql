-- with: monthly_bars
SELECT * EXCLUDE (month_end, px_return_pct) FROM monthly_bars WHERE n_days > 0
