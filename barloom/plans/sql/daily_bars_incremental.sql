SELECT *
FROM {{daily_bars}}
JOIN (
    SELECT symbol, open_time_local::DATE AS date_local,
           CASE WHEN min(load_datetime_local) >= '2025-07-01' THEN 'inserted'
                WHEN max(load_datetime_local) >= '2025-07-01' THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM asset_hourly
    GROUP BY 1, 2
) USING (symbol, date_local)
