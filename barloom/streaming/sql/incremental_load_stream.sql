SELECT * FROM {{appended_bars}}
