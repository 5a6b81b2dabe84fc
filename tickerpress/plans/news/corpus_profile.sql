-- uses: scraped_rows
SELECT
    count(*) AS total_articles,
    count(DISTINCT date_trunc('minute', published_at)) AS distinct_minutes,
    round(avg(len(regexp_extract_all(text, '[^ \t\n\v\f\r]+'))), 1) AS mean_words,
    round(100 * avg((sentiment > 0.05)::INT), 1) AS positive_pct,
    round(100 * avg((sentiment BETWEEN -0.05 AND 0.05)::INT), 1) AS neutral_pct,
    round(100 * avg((sentiment < -0.05)::INT), 1) AS negative_pct
FROM scraped_rows
