SELECT DISTINCT symbol, floor(epoch(open_time_utc) / 3600)::BIGINT AS hour FROM asset_hourly
