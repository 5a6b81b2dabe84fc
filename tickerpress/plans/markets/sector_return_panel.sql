-- uses: quote_daily_returns
SELECT symbol, quote_date, display_name AS sector, daily_return
FROM quote_daily_returns
WHERE kind = 'sector' AND daily_return IS NOT NULL
