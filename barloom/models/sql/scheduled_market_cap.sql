WITH heights AS (
    SELECT *, (date_local - genesis_date) * blocks_per_day AS block_height
    FROM {{daily_closes}}
    LEFT JOIN coin_schedules USING (coin)
), supplies AS (
    SELECT *, list_sum([
        least(greatest(block_height - epoch_blocks * i, 0), epoch_blocks) * first_reward / 2 ** i
        FOR i IN range(epochs)
    ]) AS supply
    FROM heights
)
SELECT symbol, date_local, coin, close AS price_usd, block_height,
       round(supply::VARCHAR::DECIMAL(38, 7), 2)::DOUBLE AS circulating_supply,
       round((supply * close)::VARCHAR::DECIMAL(38, 7), 2)::DOUBLE AS market_cap_usd
FROM supplies
