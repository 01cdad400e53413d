SELECT *, round(((close - open) / nullif(open, 0) * 100)::DECIMAL(38, 9), 4)::DOUBLE
       AS daily_return_pct
FROM (
    SELECT symbol, date_local, year, month,
           first(open ORDER BY open_time_utc, load_datetime_local DESC) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY open_time_utc, load_datetime_local) AS close,
           sum(volume) AS volume, sum(quote_volume) AS quote_volume, sum(trades)::BIGINT AS trades
    FROM {{stage_asset_hourly}}
    GROUP BY ALL
)
