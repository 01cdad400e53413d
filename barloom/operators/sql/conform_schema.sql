SELECT symbol, coin, open_time_local, open, high, low, close, volume, close_time_local,
       quote_volume, trades, taker_buy_base, taker_buy_quote, load_datetime_local,
       open_time_utc, close_time_utc
FROM {{stamp_load_time}}
