-- uses: scraped_rows
SELECT
    min(scrape_id) AS first_scrape_id,
    arg_min(publish_date, scrape_id) + arg_min(clock, scrape_id) AS published_at,
    arg_min(title, scrape_id) AS title,
    text,
    avg(sentiment) AS sentiment,
    coalesce(string_agg(DISTINCT source_title, '; ' ORDER BY source_title), '') AS sources,
    count(*) AS copies
FROM scraped_rows
WHERE text IS NOT NULL
GROUP BY text
