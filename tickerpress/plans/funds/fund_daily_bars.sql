WITH rolled AS (
    SELECT
        symbol,
        local_date AS trade_date,
        arg_min(open_price, line_id) FILTER (isfinite(open_price)) AS open_price,
        max(high_price) FILTER (isfinite(high_price)) AS high_price,
        min(low_price) FILTER (isfinite(low_price)) AS low_price,
        arg_max(close_price, line_id) FILTER (isfinite(close_price)) AS close_price,
        coalesce(sum(volume), 0)::BIGINT AS volume
    FROM fund_bars
    WHERE local_date IS NOT NULL
    GROUP BY symbol, local_date
)
SELECT
    *,
    coalesce(close_price / nullif(last_value(close_price IGNORE NULLS) OVER earlier, 0) - 1, 0) AS daily_return,
    (daily_return > 0)::INT AS direction
FROM rolled
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
