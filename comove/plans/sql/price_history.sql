-- with: current_prices
SELECT * FROM current_prices WHERE ts >= DATE '1978-01-01'
