SELECT coin, series, date_local, last(point_value ORDER BY point_time, point_index) AS value
FROM {{decode_market_chart}}
WHERE point_value > 0
GROUP BY ALL
