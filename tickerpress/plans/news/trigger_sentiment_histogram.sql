-- uses: trigger_articles
SELECT
    feature,
    ceil(score * 10 - 0.5)::BIGINT AS bin_no,
    CASE WHEN score > 0.05 THEN 'Positive' WHEN score < -0.05 THEN 'Negative' ELSE 'Neutral' END AS sentiment_class,
    count(*) AS n_articles
FROM (SELECT feature, sentiment::DECIMAL(18, 9) AS score FROM trigger_articles)
GROUP BY ALL
