SELECT symbol, max(high) AS high, min(low) AS low FROM asset_hourly GROUP BY symbol
