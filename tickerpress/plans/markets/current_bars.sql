SELECT
    symbol,
    bar_time,
    bar_id,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    volume
FROM company_bars
WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY bar_id DESC) = 1
