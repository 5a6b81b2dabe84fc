-- uses: distinct_articles, bars_resample_4h
WITH news AS (
    SELECT time_bucket(INTERVAL 4 HOUR, published_at) AS block_start, count(*) AS n, avg(sentiment) AS mean_sentiment
    FROM distinct_articles
    GROUP BY block_start
)
SELECT symbol, block_start, coalesce(n, 0) AS article_count, mean_sentiment, volume, bar_return
FROM bars_resample_4h
LEFT JOIN news USING (block_start)
