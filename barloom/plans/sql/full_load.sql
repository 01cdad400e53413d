SELECT symbol, coin, open_time_local, open, high, low, close, volume, close_time_local,
       quote_volume, trades, taker_buy_base, taker_buy_quote,
       TIMESTAMP '2025-07-30 18:00:00' AS load_datetime_local, open_time_utc, close_time_utc
FROM {{scan_candle_range}}
WHERE close_time_utc < fetched_at
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time_utc ORDER BY fetched_at DESC, page_id DESC, candle_index DESC
) = 1
