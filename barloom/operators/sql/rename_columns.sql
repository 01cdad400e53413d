SELECT symbol, open_time_local, open AS asset_open, high AS asset_high, low AS asset_low,
       close AS asset_close, volume AS asset_volume
FROM asset_hourly
