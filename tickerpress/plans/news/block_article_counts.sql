-- uses: distinct_articles
WITH blocks AS (
    SELECT unnest(range(news_date, news_date + INTERVAL 1 DAY, INTERVAL 4 HOUR)) AS block_start
    FROM (SELECT DISTINCT published_at::DATE::TIMESTAMP AS news_date FROM distinct_articles)
)
SELECT
    block_start,
    row_number() OVER (ORDER BY block_start) AS block_no,
    strftime(block_start, '%H:%M') || '–' || strftime(block_start + INTERVAL 4 HOUR, '%H:%M') AS interval_label,
    strftime(block_start, '%Y-%m-%d ') || interval_label AS time_block,
    count(published_at) AS article_count
FROM blocks
LEFT JOIN distinct_articles ON time_bucket(INTERVAL 4 HOUR, published_at) = block_start
GROUP BY block_start
