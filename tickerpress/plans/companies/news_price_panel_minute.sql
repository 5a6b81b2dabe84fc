-- uses: scraped_rows, bars_resample_minute
SELECT
    symbol, scrape_id, published_at, minute_start, sentiment,
    open_price, close_price, bar_return, bar_return * 100 AS return_pct
FROM (SELECT *, date_trunc('minute', published_at) AS minute_start FROM scraped_rows WHERE published_at IS NOT NULL)
JOIN tracked_symbols ON kind = 'company'
LEFT JOIN bars_resample_minute USING (symbol, minute_start)
