SELECT symbol, date_local, date_local - (isodow(date_local) - 1)::INTEGER AS week_start
FROM equity_daily
