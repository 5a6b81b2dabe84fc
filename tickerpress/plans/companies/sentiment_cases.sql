-- uses: scraped_rows, bars_resample_4h
-- Every scored row against the direction of each company in its block.
SELECT symbol, sentiment, (bar_return > 0)::INT AS actual
FROM scraped_rows
JOIN bars_resample_4h ON block_start = time_bucket(INTERVAL 4 HOUR, published_at)
JOIN tracked_symbols USING (symbol)
WHERE kind = 'company' AND sentiment IS NOT NULL AND bar_return IS NOT NULL
