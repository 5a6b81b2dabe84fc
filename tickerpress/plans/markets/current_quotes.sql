SELECT
    symbol,
    try_cast(regexp_extract(quote_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) AS bar_time,
    bar_time::DATE AS quote_date,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    volume
FROM daily_quotes
WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY quote_id DESC) = 1
