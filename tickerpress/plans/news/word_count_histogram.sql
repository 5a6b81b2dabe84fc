-- uses: scraped_rows
SELECT (len(regexp_extract_all(text, '[^ \t\n\v\f\r]+')) + 4) // 10 * 10 AS bin_center, count(*) AS n_articles
FROM scraped_rows
WHERE text IS NOT NULL
GROUP BY bin_center
