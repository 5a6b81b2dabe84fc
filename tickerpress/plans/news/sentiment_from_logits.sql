WITH weighted AS (
    SELECT
        scrape_id,
        list_transform(logits::DOUBLE[], lambda x: exp(x - list_max(logits))) AS weights
    FROM (SELECT DISTINCT scrape_id, logits FROM article_encodings)
    WHERE len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
)
SELECT
    scrape_id,
    publish_date,
    if(article_text IS NULL, 0, weights[1] / list_sum(weights)) AS positive_prob,
    if(article_text IS NULL, 0, weights[2] / list_sum(weights)) AS negative_prob,
    if(article_text IS NULL, 0, weights[3] / list_sum(weights)) AS neutral_prob,
    positive_prob - negative_prob AS sentiment_score
FROM scraped_articles
LEFT JOIN weighted USING (scrape_id)
