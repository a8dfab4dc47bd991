SELECT 1::BIGINT AS pair_id, 'HHMOOD' AS series_id, 'ZQ600' AS symbol
