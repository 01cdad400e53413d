SELECT *, open_time_local::DATE AS date_local
FROM asset_hourly
QUALIFY row_number() OVER (PARTITION BY symbol, open_time_utc ORDER BY load_datetime_local DESC) = 1
