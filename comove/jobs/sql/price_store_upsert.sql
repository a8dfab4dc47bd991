-- with: current_prices
SELECT *
FROM current_prices
JOIN (SELECT symbol, ts, min(fetched_at) AS first_fetched_at FROM prices GROUP BY ALL) USING (symbol, ts)
