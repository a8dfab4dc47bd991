-- with: clean_prices
SELECT *
FROM clean_prices
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
