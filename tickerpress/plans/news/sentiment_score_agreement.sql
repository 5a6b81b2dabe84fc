-- uses: scraped_rows, sentiment_from_logits
SELECT
    source_title,
    count(*) AS n_rows,
    avg(pow(sentiment - sentiment_score, 2)) AS mse,
    sqrt(mse) AS rmse,
    avg(abs(sentiment - sentiment_score)) AS mae,
    CASE WHEN count(DISTINCT sentiment) > 1 THEN 1 - mse / var_pop(sentiment) END AS r2,
    CASE WHEN count(DISTINCT sentiment) > 1 AND count(DISTINCT sentiment_score) > 1
        THEN pow(corr(sentiment, sentiment_score), 2) END AS squared_correlation
FROM scraped_rows
JOIN sentiment_from_logits USING (scrape_id)
WHERE article_text IS NOT NULL AND sentiment IS NOT NULL AND sentiment_score IS NOT NULL
GROUP BY source_title
