-- uses: article_block_grid
SELECT
    block_start,
    article_no,
    embedding,
    lag(embedding, 1) OVER news AS embedding_lag1,
    lag(embedding, 5) OVER news AS embedding_lag5
FROM article_block_grid
LEFT JOIN (SELECT DISTINCT scrape_id, embedding FROM article_encodings) ON scrape_id = first_scrape_id
WINDOW news AS (ORDER BY block_start, article_no)
