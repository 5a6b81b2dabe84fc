-- uses: feature_values
SELECT
    feature,
    row_number() OVER (PARTITION BY feature ORDER BY activation DESC, block_start, article_no)::INT AS place,
    block_start,
    article_no,
    activation
FROM feature_values
WHERE activation IS NOT NULL
QUALIFY place <= 5
