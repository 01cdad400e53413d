SELECT symbol, date_trunc('week', date_local)::DATE AS week_start,
       last(close ORDER BY date_local) AS weekly_close
FROM {{daily_closes}}
GROUP BY ALL
