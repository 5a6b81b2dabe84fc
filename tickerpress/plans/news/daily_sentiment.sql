-- uses: scraped_rows
SELECT
    publish_date AS news_date,
    coalesce(avg(sentiment), 0) AS sentiment_mean,
    coalesce(stddev_samp(sentiment), 0) AS sentiment_std,
    count(sentiment) AS sentiment_count
FROM scraped_rows
WHERE publish_date IS NOT NULL
GROUP BY publish_date
