-- A wall-clock time that daylight time can show is read as daylight time: the earlier instant.
SELECT symbol, open_time_local,
       floor(epoch_us(open_time_local) / 1000)::BIGINT + 3600000 * CASE
           WHEN timezone('America/New_York', timezone('UTC', open_time_local + INTERVAL 4 HOUR))
                = open_time_local THEN 4
           ELSE 5
       END AS open_ms
FROM asset_hourly
