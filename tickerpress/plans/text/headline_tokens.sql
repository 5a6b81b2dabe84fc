-- uses: headline_ingest
WITH unlinked AS (
    SELECT document_id, regexp_replace(lower(title), 'http[^\s\v\x85\pZ]+[\s\v\x85\pZ]*', '', 'g') AS title
    FROM headline_ingest
),
split AS (
    SELECT document_id, regexp_extract_all(regexp_replace(title, '[\p{Nd}\pP]', '', 'g'), '[\pL\pM]+') AS words
    FROM unlinked
)
SELECT *
FROM (SELECT document_id, generate_subscripts(words, 1)::INT AS pos, unnest(words) AS word FROM split)
ANTI JOIN stop_words USING (word)
