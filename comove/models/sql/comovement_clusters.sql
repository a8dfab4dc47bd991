-- with: complete_swings
WITH RECURSIVE links AS (
    SELECT DISTINCT series_id, symbol
    FROM complete_swings
    GROUP BY pair_id, series_id, symbol
    HAVING count(*) >= 12 AND abs(round(nullif(corr(x, y), 'NaN'), 4)) >= 0.5
), neighbours (kind, name, other_kind, other_name) AS (
    SELECT 'series', series_id, 'symbol', symbol FROM links
    UNION ALL
    SELECT 'symbol', symbol, 'series', series_id FROM links
), reached (kind, name, origin) AS (
    SELECT 'series', series_id, series_id FROM links
    UNION
    SELECT other_kind, other_name, origin FROM reached JOIN neighbours USING (kind, name)
)
SELECT kind, name, n_links, cluster_name, count(*) OVER (PARTITION BY cluster_name) AS cluster_size
FROM (SELECT kind, name, min(origin) AS cluster_name FROM reached GROUP BY ALL)
JOIN (SELECT kind, name, count(*) AS n_links FROM neighbours GROUP BY ALL) USING (kind, name)
