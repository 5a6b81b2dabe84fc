-- uses: trigger_articles
WITH words AS (
    SELECT
        feature,
        unnest(regexp_split_to_array(regexp_replace(lower(text), '[[:punct:]0-9]', '', 'g'), '[[:space:]]')) AS word
    FROM trigger_articles
)
SELECT feature, word, count(*) AS n, row_number() OVER (PARTITION BY feature ORDER BY n DESC, word)::INT AS place
FROM words
ANTI JOIN stop_words USING (word)
WHERE length(word) >= 3
GROUP BY feature, word
HAVING n >= 2
QUALIFY place <= 100
