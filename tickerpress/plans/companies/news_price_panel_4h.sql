-- uses: article_block_grid, bars_resample_4h
SELECT
    symbol, block_start, article_no, block_no, time_block, article_count, sentiment,
    open_price, high_price, low_price, close_price, volume, bar_return
FROM article_block_grid
JOIN tracked_symbols ON kind = 'company'
LEFT JOIN bars_resample_4h USING (symbol, block_start)
