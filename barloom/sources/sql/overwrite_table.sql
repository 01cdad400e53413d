SELECT symbol, date_local, open, high, low, close, volume,
       TIMESTAMP '2025-07-30 18:00:00' AS load_datetime_local
FROM {{scan_equity_daily}}
