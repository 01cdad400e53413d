SELECT *
FROM equity_hourly
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time_utc
    ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC
) = 1
