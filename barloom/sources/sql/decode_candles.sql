WITH candles AS MATERIALIZED (
    SELECT page_id, symbol, coin, fetched_at,
           generate_subscripts(candles, 1) - 1 AS candle_index, unnest(candles) AS c
    FROM {{good_candle_pages}}
), timed AS (
    SELECT *, timezone('UTC', epoch_ms(c[1]::DOUBLE::BIGINT)) AS open_time_utc,
           timezone('UTC', epoch_ms(c[7]::DOUBLE::BIGINT)) AS close_time_utc
    FROM candles
)
SELECT page_id, candle_index, symbol, coin, fetched_at,
       timezone('America/New_York', open_time_utc) AS open_time_local,
       c[2]::DOUBLE AS open, c[3]::DOUBLE AS high, c[4]::DOUBLE AS low, c[5]::DOUBLE AS close,
       c[6]::DOUBLE AS volume, timezone('America/New_York', close_time_utc) AS close_time_local,
       c[8]::DOUBLE AS quote_volume, c[9]::BIGINT AS trades, c[10]::DOUBLE AS taker_buy_base,
       c[11]::DOUBLE AS taker_buy_quote, open_time_utc, close_time_utc
FROM timed
