WITH lists AS (
    SELECT response_id, lang, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.articles[*]') END AS items
    FROM (SELECT DISTINCT * FROM news_responses WHERE status_code = 200)
),
listed AS (
    SELECT response_id, lang, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM lists
)
SELECT
    row_number() OVER (ORDER BY response_id, item_no) AS document_id,
    response_id,
    lang,
    try_cast(
        regexp_extract(item ->> 'publishedAt', '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d)Z$', 1) AS TIMESTAMP
    ) AS published_at,
    item ->> '$.source.name' AS source_name,
    item ->> 'author' AS author,
    item ->> 'title' AS title,
    item ->> 'description' AS description,
    item ->> 'content' AS content
FROM listed
