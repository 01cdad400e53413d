SELECT symbol, date_local,
       CASE WHEN high > 0 THEN round((close / high)::DECIMAL(38, 9), 4)::DOUBLE END AS close_to_high
FROM equity_daily
