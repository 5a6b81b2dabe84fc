-- uses: news_price_panel_4h, news_price_panel_minute
WITH panel_rows AS (
    SELECT symbol, '4h' AS panel, 1 AS present, bar_return FROM news_price_panel_4h
    UNION ALL
    SELECT symbol, 'minute', 1, bar_return FROM news_price_panel_minute
)
SELECT
    symbol,
    panel,
    count(present) AS n_rows,
    count(bar_return) AS n_returns,
    n_returns >= 1 AS enough_for_lasso,
    n_returns >= 30 AS enough_for_boosting
FROM (SELECT symbol, unnest(['4h', 'minute']) AS panel FROM tracked_symbols WHERE kind = 'company')
LEFT JOIN panel_rows USING (symbol, panel)
GROUP BY symbol, panel
