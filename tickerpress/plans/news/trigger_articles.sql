-- uses: top_activations, article_dedup
SELECT feature, article_no, block_start, title, text, sources, sentiment
FROM (SELECT DISTINCT feature, block_start FROM top_activations)
JOIN article_dedup ON time_bucket(INTERVAL 4 HOUR, published_at) = block_start
WHERE feature IN ('emb_70_lag1', 'emb_13_lag1', 'emb_59', 'emb_48', 'emb_71')
