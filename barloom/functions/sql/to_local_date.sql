SELECT symbol, open_time_local, open_time_local::DATE AS date_local FROM asset_hourly
