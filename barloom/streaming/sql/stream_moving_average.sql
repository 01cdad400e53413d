SELECT * EXCLUDE (weekly_close)
FROM {{weekly_moving_average}}
QUALIFY date_local = max(date_local) OVER (PARTITION BY symbol)
