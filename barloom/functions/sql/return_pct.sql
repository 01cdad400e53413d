SELECT symbol, date_local,
       round(((close - open) / nullif(open, 0) * 100)::DECIMAL(38, 9), 4)::DOUBLE AS return_pct
FROM equity_daily
