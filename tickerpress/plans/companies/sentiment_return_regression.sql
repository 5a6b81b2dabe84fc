-- uses: block_sentiment_returns
SELECT
    symbol,
    count(*) AS n_blocks,
    if(count(DISTINCT mean_sentiment) > 1, regr_intercept(bar_return, mean_sentiment), avg(bar_return)) AS intercept,
    CASE WHEN count(DISTINCT mean_sentiment) > 1 THEN regr_slope(bar_return, mean_sentiment) END AS slope,
    CASE WHEN count(DISTINCT mean_sentiment) > 1 AND count(DISTINCT bar_return) > 1
        THEN pow(corr(bar_return, mean_sentiment), 2) END AS r_squared
FROM block_sentiment_returns
WHERE mean_sentiment IS NOT NULL AND bar_return IS NOT NULL
GROUP BY symbol
