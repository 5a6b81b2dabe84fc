-- uses: current_bars
SELECT
    row_number() OVER (ORDER BY bar_time, symbol) AS row_no,
    bar_time::DATE AS bar_date,
    bar_time, symbol, open_price, high_price, low_price, close_price, volume
FROM current_bars
