SELECT symbol, week_start,
       least(row_number() OVER (PARTITION BY symbol ORDER BY week_start), 200) AS weeks_in_window
FROM {{weekly_close}}
