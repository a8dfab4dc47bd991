-- with: aligned_months
WITH cells AS (
    SELECT pair_id, measure, indicator AS x, y, round_even(x * 1e6, 0) AS x_level, round_even(y * 1e6, 0) AS y_level
    FROM aligned_months
    UNPIVOT INCLUDE NULLS (
        y FOR measure IN (px_open, px_high, px_low, px_close, px_avg_close, px_avg_volume, px_return_pct, px_range_pct)
    )
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY pair_id, measure ORDER BY x_level)
            + (count(*) OVER (PARTITION BY pair_id, measure, x_level) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY pair_id, measure ORDER BY y_level)
            + (count(*) OVER (PARTITION BY pair_id, measure, y_level) - 1) / 2 AS y_rank
    FROM cells
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    pair_id,
    measure,
    count(x) AS n_months,
    CASE WHEN count(x) >= 6 THEN nullif(corr(x, y), 'NaN') END AS pearson,
    CASE WHEN count(x) >= 6 THEN nullif(corr(x_rank, y_rank), 'NaN') END AS spearman
FROM (SELECT DISTINCT pair_id, measure FROM cells)
LEFT JOIN ranked USING (pair_id, measure)
GROUP BY ALL
