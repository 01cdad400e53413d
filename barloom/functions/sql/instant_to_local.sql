SELECT symbol, open_time_utc, open_time_local FROM equity_hourly
