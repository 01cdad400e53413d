WITH loads AS (
    SELECT DISTINCT *,
           [open, high, low, close, volume, quote_volume, trades, taker_buy_base, taker_buy_quote]
               AS measures
    FROM asset_hourly
), versions AS (
    SELECT *
    FROM loads
    QUALIFY measures IS DISTINCT FROM
            lag(measures) OVER (PARTITION BY symbol, open_time_utc ORDER BY load_datetime_local)
)
SELECT symbol, open_time_utc, row_number() OVER bar AS version_no,
       load_datetime_local AS valid_from,
       lead(load_datetime_local) OVER bar AS valid_to, open, high, low, close, volume, trades
FROM versions
WINDOW bar AS (PARTITION BY symbol, open_time_utc ORDER BY load_datetime_local)
QUALIFY count(*) OVER (PARTITION BY symbol, open_time_utc) > 1
