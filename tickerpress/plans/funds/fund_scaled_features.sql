-- uses: fund_daily_features
WITH split AS (
    SELECT
        symbol,
        trade_date,
        row_number() OVER (fund ORDER BY trade_date) <= floor(count(*) OVER fund * 0.7::DOUBLE) AS is_train,
        * EXCLUDE (symbol, trade_date)
    FROM fund_daily_features
    WINDOW fund AS (PARTITION BY symbol)
    QUALIFY count(*) OVER fund >= 5
),
cells AS (
    UNPIVOT split ON COLUMNS(* EXCLUDE (symbol, trade_date, is_train, direction)) INTO NAME feature VALUE cell
),
scaled AS (
    SELECT symbol, trade_date, is_train, direction, feature, (cell - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS cell
    FROM cells
    JOIN (
        SELECT symbol, feature, quantile_cont(cell, [0.25, 0.5, 0.75]) AS q FROM cells WHERE is_train GROUP BY ALL
    ) USING (symbol, feature)
)
PIVOT scaled ON feature IN (
    'sentiment_mean', 'sentiment_std', 'sentiment_count', 'price_range', 'price_change',
    'ma_3', 'volatility_3', 'volume_change_3', 'sentiment_ma_3', 'sentiment_volatility_3',
    'ma_5', 'volatility_5', 'volume_change_5', 'sentiment_ma_5', 'sentiment_volatility_5',
    'sentiment_momentum', 'sentiment_price_impact'
) USING first(cell)
