SELECT symbol, sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       sum(trades)::BIGINT AS trades
FROM asset_hourly
GROUP BY symbol
