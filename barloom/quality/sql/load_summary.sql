SELECT source, symbol, load_datetime_local, count(*) AS row_count,
       min(open_time_local) AS first_time, max(open_time_local) AS last_time,
       (sum(count(*)) OVER (PARTITION BY source, symbol ORDER BY load_datetime_local))::BIGINT
           AS rows_after
FROM {{stored_bars}}
GROUP BY source, symbol, load_datetime_local
