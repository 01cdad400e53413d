SELECT symbol, open_time_utc,
       CASE WHEN close < low THEN low WHEN close > high THEN high ELSE close END AS close_in_range
FROM asset_hourly
