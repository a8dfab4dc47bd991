-- with: aligned_months
SELECT this.*, next_bar.px_return_pct AS next_return_pct
FROM aligned_months AS this
JOIN monthly_bars AS next_bar ON next_bar.symbol = this.symbol AND next_bar.period = this.period + INTERVAL 1 MONTH
WHERE next_bar.px_return_pct IS NOT NULL
