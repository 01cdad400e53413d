SELECT symbol, first(open ORDER BY open_time_utc, load_datetime_local DESC) AS first_open
FROM asset_hourly
GROUP BY symbol
