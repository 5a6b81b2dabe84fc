-- uses: fund_daily_bars, daily_sentiment
SELECT *
FROM fund_daily_bars
ASOF JOIN daily_sentiment ON trade_date >= news_date
WHERE trade_date - news_date <= 1
