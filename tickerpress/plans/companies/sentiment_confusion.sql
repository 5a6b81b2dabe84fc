-- uses: sentiment_cases
WITH cells AS (
    SELECT symbol, unnest([0, 0, 1, 1]) AS predicted, unnest([0, 1, 0, 1]) AS actual
    FROM (SELECT DISTINCT symbol FROM sentiment_cases)
)
SELECT
    symbol, predicted, actual,
    count(sentiment) AS n,
    sum(n) OVER (PARTITION BY predicted, actual)::BIGINT AS pooled_n
FROM cells
LEFT JOIN (SELECT *, (sentiment > 0)::INT AS predicted FROM sentiment_cases) USING (symbol, predicted, actual)
GROUP BY symbol, predicted, actual
