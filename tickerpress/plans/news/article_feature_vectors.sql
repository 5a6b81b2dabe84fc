-- uses: feature_values
SELECT
    block_start,
    article_no,
    list(coalesce(activation, 0) ORDER BY feature_no) AS features,
    (count(*) - count(activation))::INT AS n_filled
FROM feature_values
GROUP BY block_start, article_no
