-- Every distinct download of a day, with NaN and infinities as null.
SELECT DISTINCT
    symbol,
    ts,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    volume,
    fetched_at
FROM prices
