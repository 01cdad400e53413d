SELECT symbol, date_local, close, round(close::DECIMAL(38, 7), 2)::DOUBLE AS quoted_close
FROM equity_daily
