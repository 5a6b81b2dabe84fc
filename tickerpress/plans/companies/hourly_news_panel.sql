-- uses: article_block_grid, wide_bars_to_blocks
SELECT
    symbol, block_start, article_no, block_no, time_block, article_count, sentiment,
    open_price, high_price, low_price, close_price, volume, bar_return
FROM article_block_grid
JOIN tracked_symbols ON symbol IN (SELECT symbol FROM wide_bars_to_blocks)
LEFT JOIN wide_bars_to_blocks USING (symbol, time_block)
