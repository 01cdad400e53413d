SELECT 'asset_hourly' AS source, *, epoch_us(open_time_utc) AS bar FROM asset_hourly
UNION ALL BY NAME
SELECT 'equity_daily' AS source, *, date_local::TIMESTAMP AS open_time_local,
       epoch_us(date_local) AS bar
FROM equity_daily
UNION ALL BY NAME
SELECT 'equity_hourly' AS source, *, epoch_us(open_time_utc) AS bar FROM equity_hourly
