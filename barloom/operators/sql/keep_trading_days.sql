SELECT a.*, a.open_time_local::DATE AS date_local
FROM asset_hourly a
WHERE EXISTS (
    SELECT 1
    FROM symbol_pairs p
    JOIN equity_daily e ON e.symbol = p.equity_symbol
    WHERE p.asset_symbol = a.symbol AND e.date_local = a.open_time_local::DATE
)
