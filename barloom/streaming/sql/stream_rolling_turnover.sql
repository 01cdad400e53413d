SELECT coin, to_timestamp((floor(epoch(open_time_utc) / 21600) - back) * 21600) AS window_start,
       count(*) AS row_count, sum(trades)::BIGINT AS trades, sum(quote_volume) AS quote_volume,
       max(high) AS high, min(low) AS low
FROM asset_hourly, range(4) AS windows(back)
GROUP BY ALL
