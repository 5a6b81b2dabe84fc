-- uses: distinct_articles
SELECT row_number() OVER (ORDER BY published_at NULLS LAST, text) AS article_no, *
FROM distinct_articles
