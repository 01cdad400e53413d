WITH points AS {{decode_market_chart}}
SELECT coin, point_time, p.date_local, p.point_value AS price_usd,
       m.point_value AS market_cap_usd, v.point_value AS volume_usd
FROM points p
JOIN points m USING (coin, point_time)
JOIN points v USING (coin, point_time)
WHERE p.series = 'prices' AND m.series = 'market_caps' AND v.series = 'total_volumes'
