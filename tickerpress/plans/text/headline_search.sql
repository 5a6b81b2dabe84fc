-- uses: headline_ingest
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY published_at DESC NULLS LAST, document_id)::INT AS place,
    document_id,
    published_at,
    title
FROM headline_ingest
JOIN search_phrases USING (lang)
WHERE contains(lower(title), lower(phrase))
    OR contains(lower(description), lower(phrase))
    OR contains(lower(content), lower(phrase))
GROUP BY lang, document_id, published_at, title
HAVING bool_or(phrase_group = 'policy') AND bool_or(phrase_group = 'market')
QUALIFY place <= 100
