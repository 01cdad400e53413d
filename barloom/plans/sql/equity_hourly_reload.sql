WITH fresh AS (
    SELECT symbol, open_time_local, open, high, low, close, volume,
           TIMESTAMP '2025-07-30 18:00:00' AS load_datetime_local, open_time_utc
    FROM {{scan_equity_hourly}}
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM equity_hourly WHERE symbol NOT IN (SELECT symbol FROM fresh)
