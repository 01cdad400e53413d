WITH fresh AS {{overwrite_table}}
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM equity_daily WHERE symbol NOT IN (SELECT symbol FROM fresh)
