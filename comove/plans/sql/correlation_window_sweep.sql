-- with: aligned_months
SELECT
    pair_id,
    period,
    CASE WHEN regr_count(x, y) OVER one_year >= 6 THEN nullif(corr(x, y) OVER one_year, 'NaN') END AS corr_12,
    CASE WHEN regr_count(x, y) OVER two_years >= 12 THEN nullif(corr(x, y) OVER two_years, 'NaN') END AS corr_24,
    CASE WHEN regr_count(x, y) OVER five_years >= 30 THEN nullif(corr(x, y) OVER five_years, 'NaN') END AS corr_60,
    CASE WHEN regr_count(x, y) OVER ten_years >= 60 THEN nullif(corr(x, y) OVER ten_years, 'NaN') END AS corr_120
FROM (SELECT pair_id, period, indicator AS x, px_close AS y FROM aligned_months)
WINDOW
    one_year AS (PARTITION BY pair_id ORDER BY period ROWS 11 PRECEDING),
    two_years AS (PARTITION BY pair_id ORDER BY period ROWS 23 PRECEDING),
    five_years AS (PARTITION BY pair_id ORDER BY period ROWS 59 PRECEDING),
    ten_years AS (PARTITION BY pair_id ORDER BY period ROWS 119 PRECEDING)
