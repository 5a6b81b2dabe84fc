-- uses: sentiment_cases
WITH steps AS (
    SELECT symbol, sentiment AS threshold, sum(actual) AS up, sum(1 - actual) AS down FROM sentiment_cases GROUP BY ALL
    UNION ALL
    SELECT DISTINCT symbol, NULL, 0, 0 FROM sentiment_cases
)
SELECT
    symbol,
    row_number() OVER curve - 1 AS point_no,
    threshold,
    sum(up) OVER curve::BIGINT AS tp,
    sum(down) OVER curve::BIGINT AS fp,
    tp / nullif(sum(up) OVER company, 0) AS tpr,
    fp / nullif(sum(down) OVER company, 0) AS fpr
FROM steps
WINDOW company AS (PARTITION BY symbol), curve AS (PARTITION BY symbol ORDER BY threshold DESC NULLS FIRST)
