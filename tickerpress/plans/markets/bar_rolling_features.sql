-- uses: current_bars
WITH changes AS (
    SELECT
        *,
        close_price / nullif(lag(close_price) OVER series, 0) - 1 AS close_return,
        (high_price - lag(high_price) OVER series) / nullif(lag(high_price) OVER series, 0) * 100 AS high_return_pct
    FROM current_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT
    symbol,
    bar_time,
    close_return,
    high_return_pct,
    CASE WHEN count(close_price) OVER three = 3 THEN avg(close_price) OVER three END AS ma_3,
    CASE WHEN count(close_price) OVER five = 5 THEN avg(close_price) OVER five END AS ma_5,
    CASE WHEN count(close_return) OVER three = 3 THEN stddev_samp(close_return) OVER three END AS volatility_3,
    CASE WHEN count(close_return) OVER five = 5 THEN stddev_samp(close_return) OVER five END AS volatility_5,
    CASE WHEN count(volume) OVER three = 3 THEN volume / nullif(avg(volume) OVER three, 0) END AS relative_volume_3,
    CASE WHEN count(volume) OVER five = 5 THEN volume / nullif(avg(volume) OVER five, 0) END AS relative_volume_5
FROM changes
WINDOW
    three AS (PARTITION BY symbol ORDER BY bar_time ROWS 2 PRECEDING),
    five AS (PARTITION BY symbol ORDER BY bar_time ROWS 4 PRECEDING)
