SELECT symbol, date_local, close AS price_usd,
       round(supply::DECIMAL(38, 7), 2)::DOUBLE AS circulating_supply,
       round((supply * close)::VARCHAR::DECIMAL(38, 7), 2)::DOUBLE AS market_cap_usd
FROM {{daily_closes}}
JOIN {{circulating_supply}} USING (symbol, date_local)
