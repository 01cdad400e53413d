WITH latest AS (
    SELECT *, floor(epoch(open_time_utc) / 3600)::BIGINT AS hour
    FROM asset_hourly
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time_utc ORDER BY load_datetime_local DESC) = 1
), usable AS (
    SELECT *
    FROM latest
    ANTI JOIN {{price_spikes}} AS spikes USING (symbol, open_time_utc)
    WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
      AND (volume < 0 OR volume < taker_buy_base) IS NOT TRUE
      AND load_datetime_local > close_time_local
    QUALIFY row_number() OVER (PARTITION BY symbol, hour ORDER BY open_time_utc DESC) = 1
), grid AS (
    SELECT symbol, unnest(generate_series(min(hour), max(hour))) AS hour FROM usable GROUP BY symbol
), carried AS (
    SELECT u.* EXCLUDE (hour), g.hour, g.hour - u.hour AS age,
           EXISTS (FROM latest l WHERE l.symbol = g.symbol AND l.hour = g.hour) AS has_bar
    FROM grid g
    ASOF JOIN usable u ON g.symbol = u.symbol AND g.hour >= u.hour
)
SELECT symbol, to_timestamp(hour * 3600) AS hour_start,
       if(age = 0, open, close) AS open, if(age = 0, high, close) AS high,
       if(age = 0, low, close) AS low, close,
       if(age = 0, volume, 0) AS volume, if(age = 0, trades, 0) AS trades,
       CASE WHEN age = 0 THEN 'bar' WHEN has_bar THEN 'rejected' ELSE 'missing' END AS origin,
       age AS age_hours
FROM carried
