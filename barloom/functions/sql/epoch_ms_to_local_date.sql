SELECT symbol, floor(epoch_us(open_time_utc) / 1000)::BIGINT AS open_ms,
       open_time_local::DATE AS date_local
FROM asset_hourly
