SELECT *, TIMESTAMP '2025-07-30 18:00:00' AS load_datetime_local FROM {{decode_candles}}
