-- uses: scraped_rows
SELECT
    date_trunc('minute', published_at) AS minute_start,
    count(*) AS n_articles,
    count(*) FILTER (sentiment > 0.05) AS n_positive,
    count(*) FILTER (sentiment BETWEEN -0.05 AND 0.05) AS n_neutral,
    count(*) FILTER (sentiment < -0.05) AS n_negative,
    count(*) FILTER (sentiment IS NULL) AS n_unscored
FROM scraped_rows
WHERE published_at IS NOT NULL
GROUP BY minute_start
