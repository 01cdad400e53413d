SELECT * FROM asset_hourly ORDER BY symbol, open_time_utc
