-- uses: fund_sentiment_asof
WITH counted AS (
    SELECT
        symbol,
        count(*) AS n_days,
        count(*) FILTER (predicted = direction) AS n_correct,
        n_correct / n_days AS accuracy,
        coalesce(avg(direction) FILTER (predicted = 1), 0) AS precision_up,
        coalesce(avg(predicted) FILTER (direction = 1), 0) AS recall_up,
        coalesce(2 * precision_up * recall_up / nullif(precision_up + recall_up, 0), 0) AS f1_up
    FROM (SELECT symbol, direction, (round(sentiment_mean, 9) > 0)::INT AS predicted FROM fund_sentiment_asof)
    GROUP BY symbol
),
tested AS (
    SELECT *, list_sum(list_transform(
        generate_series(n_correct, n_days),
        lambda k: exp(lgamma(n_days + 1) - lgamma(k + 1) - lgamma(n_days - k + 1) - n_days * ln(2))
    )) AS p_value
    FROM counted
)
SELECT *, printf(if(p_value < 0.0001, '%.2e', '%.4f'), printf('%.9e', p_value)::DOUBLE) AS p_text
FROM tested
