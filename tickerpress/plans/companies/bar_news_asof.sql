-- uses: scraped_rows, current_bars
SELECT symbol, bar_time, scrape_id, published_at, sentiment
FROM current_bars
ASOF JOIN (
    SELECT * FROM scraped_rows QUALIFY row_number() OVER (PARTITION BY published_at ORDER BY scrape_id DESC) = 1
) ON bar_time >= published_at
WHERE published_at >= bar_time - INTERVAL 24 HOUR
