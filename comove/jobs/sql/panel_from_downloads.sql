-- with: ingest_price_files as clean_prices, ingest_indicator_responses as clean_indicators, panel
SELECT * FROM panel
