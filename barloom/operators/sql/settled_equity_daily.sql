SELECT *
FROM equity_daily
QUALIFY row_number() OVER (
    PARTITION BY symbol, date_local ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC
) = 1
