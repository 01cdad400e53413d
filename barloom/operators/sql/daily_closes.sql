SELECT symbol, open_time_local::DATE AS date_local, close, coin
FROM asset_hourly
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time_local::DATE ORDER BY open_time_utc DESC, load_datetime_local DESC
) = 1
