-- uses: news_price_panel_4h, bars_resample_4h
WITH earlier_bars AS (
    SELECT symbol, block_start, lag(high_price) OVER (PARTITION BY symbol ORDER BY block_start) AS previous_high
    FROM bars_resample_4h
)
SELECT
    symbol, block_start, article_no, high_price,
    (high_price - previous_high) / nullif(previous_high, 0) * 100 AS bar_high_return,
    (high_price - lag(high_price) OVER panel) / nullif(lag(high_price) OVER panel, 0) * 100 AS row_high_return
FROM news_price_panel_4h
LEFT JOIN earlier_bars USING (symbol, block_start)
WINDOW panel AS (PARTITION BY symbol ORDER BY block_start, article_no)
