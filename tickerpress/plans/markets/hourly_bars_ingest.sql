WITH payloads AS (
    SELECT download_id, symbol, list_filter(regexp_split_to_array(payload, '\r?\n'), lambda l: l <> '') AS all_lines
    FROM price_downloads
),
split AS (
    SELECT
        download_id,
        symbol,
        all_lines[1] = 'Datetime,Close,High,Low,Open,Volume' AS close_first,
        generate_subscripts(all_lines, 1) AS line_no,
        string_split(unnest(all_lines), ',') AS fields
    FROM payloads
    WHERE all_lines[1] IN ('date,1. open,2. high,3. low,4. close,5. volume', 'Datetime,Close,High,Low,Open,Volume')
),
parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP)
            AS bar_time,
        list_transform(fields, lambda f: try_cast(regexp_extract(f, '^-?\d+(\.\d+)?$') AS DOUBLE)) AS prices
    FROM split
    WHERE len(fields) = 6
)
SELECT
    symbol,
    bar_time,
    prices[if(close_first, 5, 2)] AS open_price,
    prices[3] AS high_price,
    prices[4] AS low_price,
    prices[if(close_first, 2, 5)] AS close_price,
    try_cast(regexp_extract(fields[6], '^-?\d+$') AS BIGINT) AS volume,
    download_id
FROM parsed
WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY download_id DESC, line_no DESC) = 1
