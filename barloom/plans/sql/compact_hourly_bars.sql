SELECT * EXCLUDE (date_local), year(open_time_local) AS year FROM {{current_bars}}
