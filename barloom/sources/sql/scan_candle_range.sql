SELECT *
FROM {{decode_candles}}
WHERE open_time_local >= '2017-01-01' AND open_time_local < '2025-07-30 18:00:00'
