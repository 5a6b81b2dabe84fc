-- uses: current_quotes
SELECT
    symbol, quote_date, kind, display_name, close_price,
    close_price / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY quote_date), 0) - 1 AS daily_return
FROM current_quotes
LEFT JOIN tracked_symbols USING (symbol)
WHERE close_price IS NOT NULL
