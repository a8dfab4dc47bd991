-- with: point_in_time_alignment
WITH moves AS (
    SELECT *, nullif(sign(known_value - lag(known_value) OVER history), 0) AS direction
    FROM point_in_time_alignment
    WHERE px_close > 0
    WINDOW history AS (PARTITION BY pair_id ORDER BY period)
), positions AS (
    SELECT *, coalesce(last_value(direction IGNORE NULLS) OVER history > 0, false) AS is_invested
    FROM moves
    WINDOW history AS (PARTITION BY pair_id ORDER BY period)
), steps AS (
    SELECT *, lag(is_invested, 1, false) OVER history AS was_invested, px_close / lag(px_close) OVER history AS growth
    FROM positions
    WINDOW history AS (PARTITION BY pair_id ORDER BY period)
), valued AS (
    SELECT
        pair_id,
        period,
        is_invested,
        count(*) FILTER (is_invested <> was_invested) OVER history AS n_trades,
        product(CASE WHEN was_invested THEN growth ELSE 1 END) OVER history AS strategy_value,
        px_close / first_value(px_close) OVER history AS hold_value
    FROM steps
    WINDOW history AS (PARTITION BY pair_id ORDER BY period)
)
SELECT
    *,
    (strategy_value / max(strategy_value) OVER history - 1) * 100 AS strategy_drawdown_pct,
    (hold_value / max(hold_value) OVER history - 1) * 100 AS hold_drawdown_pct
FROM valued
WINDOW history AS (PARTITION BY pair_id ORDER BY period)
