SELECT bars.*
FROM {{full_load}} bars
JOIN {{high_water_mark}} USING (symbol)
WHERE epoch_ms(open_time_utc) >= resume_ms
