SELECT * EXCLUDE (date_local) FROM {{current_bars}}
