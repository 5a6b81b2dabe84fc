-- Every scraped row with its text, valid time and finite sentiment.
SELECT
    scrape_id,
    publish_date,
    CASE WHEN regexp_full_match(publish_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_cast(publish_time AS TIME) END AS clock,
    publish_date + clock AS published_at,
    article_title AS title,
    article_text,
    coalesce(article_text, body_partial) AS text,
    source_title,
    CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment
FROM scraped_articles
