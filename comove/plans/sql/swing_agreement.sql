-- with: complete_swings
SELECT
    pair_id,
    count(*) AS n_months,
    count(*) FILTER (x_sign = 1 AND y_sign = 1) AS n_both_up,
    count(*) FILTER (x_sign = -1 AND y_sign = -1) AS n_both_down,
    count(*) FILTER (x_sign = 1 AND y_sign = -1) AS n_indicator_up,
    count(*) FILTER (x_sign = -1 AND y_sign = 1) AS n_price_up,
    count(*) FILTER (x_sign = 0 OR y_sign = 0) AS n_flat,
    (n_both_up + n_both_down) / nullif(n_months - n_flat, 0) AS agreement,
    CASE WHEN n_months >= 6 THEN nullif(corr(x, y), 'NaN') END AS swing_corr
FROM (SELECT *, sign(round(x, 4)) AS x_sign, sign(round(y, 4)) AS y_sign FROM complete_swings)
GROUP BY pair_id
