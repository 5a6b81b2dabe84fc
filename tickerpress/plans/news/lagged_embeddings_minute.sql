-- uses: scraped_rows
SELECT scrape_id, published_at, embedding, lag(embedding, 5) OVER (ORDER BY published_at, scrape_id) AS embedding_lag5
FROM scraped_rows
LEFT JOIN (SELECT DISTINCT scrape_id, embedding FROM article_encodings) USING (scrape_id)
WHERE published_at IS NOT NULL
