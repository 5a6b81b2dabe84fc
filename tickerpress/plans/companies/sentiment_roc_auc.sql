-- uses: sentiment_cases
-- The area is the Mann-Whitney statistic of the up cases' mid-ranks.
WITH ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
    FROM sentiment_cases
    WINDOW scores AS (PARTITION BY symbol ORDER BY sentiment)
)
SELECT
    symbol,
    count(*) FILTER (actual = 1) AS n_up,
    count(*) FILTER (actual = 0) AS n_down,
    (sum(mid_rank * actual) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS auc,
    if(median(sentiment) FILTER (actual = 0) > median(sentiment) FILTER (actual = 1), 1 - auc, auc) AS auc_auto
FROM ranked
GROUP BY symbol
