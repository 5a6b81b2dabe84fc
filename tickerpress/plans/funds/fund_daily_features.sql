-- uses: fund_sentiment_asof
WITH raw AS (
    SELECT
        symbol, trade_date, direction, sentiment_mean, sentiment_std,
        sentiment_count::DOUBLE AS sentiment_count,
        (high_price - low_price) / nullif(open_price, 0) AS price_range,
        (close_price - open_price) / nullif(open_price, 0) AS price_change,
        CASE WHEN count(close_price) OVER three = 3 THEN avg(close_price) OVER three END AS ma_3,
        CASE WHEN count(*) OVER three = 3 THEN stddev_samp(daily_return) OVER three END AS volatility_3,
        CASE WHEN count(*) OVER three = 3 THEN volume / nullif(avg(volume) OVER three, 0) END AS volume_change_3,
        CASE WHEN count(*) OVER three = 3 THEN avg(sentiment_mean) OVER three END AS sentiment_ma_3,
        CASE WHEN count(*) OVER three = 3 THEN stddev_samp(sentiment_mean) OVER three END AS sentiment_volatility_3,
        CASE WHEN count(close_price) OVER five = 5 THEN avg(close_price) OVER five END AS ma_5,
        CASE WHEN count(*) OVER five = 5 THEN stddev_samp(daily_return) OVER five END AS volatility_5,
        CASE WHEN count(*) OVER five = 5 THEN volume / nullif(avg(volume) OVER five, 0) END AS volume_change_5,
        CASE WHEN count(*) OVER five = 5 THEN avg(sentiment_mean) OVER five END AS sentiment_ma_5,
        CASE WHEN count(*) OVER five = 5 THEN stddev_samp(sentiment_mean) OVER five END AS sentiment_volatility_5,
        sentiment_mean - lag(sentiment_mean) OVER (PARTITION BY symbol ORDER BY trade_date) AS sentiment_momentum,
        sentiment_mean * price_range AS sentiment_price_impact
    FROM fund_sentiment_asof
    WINDOW
        three AS (PARTITION BY symbol ORDER BY trade_date ROWS 2 PRECEDING),
        five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING)
)
SELECT symbol, trade_date, coalesce(COLUMNS(* EXCLUDE (symbol, trade_date)), 0)
FROM raw
