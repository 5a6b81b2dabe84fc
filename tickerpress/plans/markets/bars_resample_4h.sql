-- uses: current_bars
SELECT *, (close_price - open_price) / nullif(open_price, 0) AS bar_return
FROM (
    SELECT
        symbol,
        time_bucket(INTERVAL 4 HOUR, bar_time) AS block_start,
        arg_min(open_price, bar_time) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        arg_max(close_price, bar_time) AS close_price,
        coalesce(sum(volume), 0)::BIGINT AS volume,
        count(*) AS n_bars
    FROM current_bars
    GROUP BY symbol, block_start
)
