SELECT d.symbol, w.week_start, d.date_local, d.close, w.weekly_close
FROM {{daily_closes}} d
JOIN {{weekly_close}} w ON w.symbol = d.symbol AND d.date_local - w.week_start BETWEEN 0 AND 6
