-- uses: scraped_rows, current_bars
SELECT scrape_id, wanted.symbol, published_at, bar_time, close_price, volume
FROM (SELECT scrape_id, published_at, symbol FROM scraped_rows JOIN tracked_symbols ON kind = 'company') AS wanted
ASOF JOIN current_bars ON wanted.symbol = current_bars.symbol AND published_at >= bar_time
WHERE bar_time >= published_at - INTERVAL 24 HOUR
