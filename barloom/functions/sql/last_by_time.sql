SELECT symbol, last(close ORDER BY open_time_utc, load_datetime_local) AS last_close
FROM asset_hourly
GROUP BY symbol
