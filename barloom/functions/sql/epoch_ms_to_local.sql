SELECT symbol, floor(epoch_us(close_time_utc) / 1000)::BIGINT AS close_ms,
       date_trunc('millisecond', close_time_local) AS close_time_local
FROM asset_hourly
