SELECT * EXCLUDE (scrape_id) REPLACE (CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment)
FROM scraped_articles
