-- uses: hourly_bars_ingest
WITH rolled AS (
    SELECT
        symbol,
        time_bucket(INTERVAL 4 HOUR, bar_time) AS block_start,
        arg_min(open_price, bar_time) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        arg_max(close_price, bar_time) AS close_price,
        sum(volume) AS volume
    FROM hourly_bars_ingest
    JOIN tracked_symbols USING (symbol)
    WHERE kind = 'company'
    GROUP BY symbol, block_start
),
blocks AS (
    SELECT DISTINCT
        block_start,
        strftime(block_start, '%H:%M') || '–' || strftime(block_start + INTERVAL 4 HOUR, '%H:%M') AS interval_label
    FROM rolled
)
SELECT
    symbol,
    strftime(block_start, '%Y-%m-%d ') || interval_label AS time_block,
    block_start::DATE AS block_date,
    interval_label, open_price, high_price, low_price, close_price,
    coalesce(volume, 0)::BIGINT AS volume,
    (close_price - open_price) / nullif(open_price, 0) AS bar_return
FROM blocks
JOIN tracked_symbols ON symbol IN (SELECT symbol FROM rolled)
LEFT JOIN rolled USING (symbol, block_start)
