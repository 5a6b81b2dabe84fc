-- uses: sector_return_panel, daily_sentiment
SELECT
    sector,
    count(DISTINCT symbol) AS n_funds,
    count(*) AS n_rows,
    avg(daily_return) AS mean_return,
    CASE WHEN count(DISTINCT daily_return) > 1 AND count(DISTINCT sentiment_mean) > 1
        THEN corr(daily_return, sentiment_mean) END AS correlation
FROM sector_return_panel
ASOF JOIN daily_sentiment ON quote_date >= news_date
WHERE quote_date - news_date <= 1
GROUP BY sector
