SELECT *, round(((asset_close - asset_open) / nullif(asset_open, 0) * 100)::DECIMAL(38, 9),
       4)::DOUBLE
           AS asset_return_pct
FROM (
    SELECT symbol, open_time_local::DATE AS date_local,
           first(open ORDER BY open_time_utc, load_datetime_local DESC) AS asset_open,
           max(high) AS asset_high, min(low) AS asset_low,
           last(close ORDER BY open_time_utc, load_datetime_local) AS asset_close,
           sum(volume) AS asset_volume
    FROM {{filter_session_hours}}
    GROUP BY ALL
)
