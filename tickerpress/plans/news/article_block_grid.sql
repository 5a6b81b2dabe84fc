-- uses: article_dedup, block_article_counts
SELECT
    block_start, coalesce(article_no, 0) AS article_no, block_no, interval_label, time_block, article_count,
    first_scrape_id, published_at, title, sentiment
FROM block_article_counts
LEFT JOIN article_dedup ON time_bucket(INTERVAL 4 HOUR, published_at) = block_start
