SELECT symbol, date_local, (date_local - DATE '2009-01-03') * 144 AS block_height
FROM {{daily_closes}}
