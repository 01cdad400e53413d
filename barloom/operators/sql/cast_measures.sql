SELECT * REPLACE (volume::DOUBLE AS volume) FROM equity_hourly
