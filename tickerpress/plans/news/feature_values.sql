-- uses: lagged_embeddings_4h
-- One row per grid row and feature; the value is null where it is missing.
SELECT block_start, article_no, feature_no, feature, CASE WHEN isfinite(cell) THEN cell::DOUBLE END AS activation
FROM (
    SELECT
        block_start,
        article_no,
        feature_no,
        if(feature_no <= 96, 'emb_' || feature_no, 'emb_' || (feature_no - 96) || '_lag1') AS feature,
        if(feature_no <= 96, embedding[feature_no], embedding_lag1[feature_no - 96]) AS cell
    FROM (SELECT *, unnest(generate_series(1, 192)) AS feature_no FROM lagged_embeddings_4h)
)
