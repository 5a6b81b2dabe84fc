-- uses: current_quotes
SELECT bar_time, symbol, display_name AS index_name, open_price, high_price, low_price, close_price, volume
FROM (SELECT DISTINCT bar_time FROM current_quotes JOIN tracked_symbols USING (symbol) WHERE kind = 'index')
JOIN tracked_symbols ON kind = 'index'
LEFT JOIN current_quotes USING (symbol, bar_time)
