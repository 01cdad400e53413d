SELECT symbol, date_local, open AS equity_open, high AS equity_high, low AS equity_low,
       close AS equity_close, volume AS equity_volume
FROM equity_daily
