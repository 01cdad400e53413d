SELECT symbol, coin, open_time_local, close_time_local, open, high, low, close, volume,
       quote_volume, trades, taker_buy_base, taker_buy_quote, load_datetime_local,
       open_time_local::DATE AS date_local, year(open_time_local) AS year,
       month(open_time_local) AS month, hour(open_time_local) AS hour, open_time_utc, close_time_utc
FROM asset_hourly
