SELECT symbol, to_timestamp((previous + 1) * 3600) AS gap_start,
       to_timestamp(hour * 3600) AS gap_end,
       hour - previous - 1 AS missing_hours
FROM (SELECT *, lag(hour) OVER (PARTITION BY symbol ORDER BY hour) AS previous
    FROM {{present_hours}})
WHERE hour - previous > 1
