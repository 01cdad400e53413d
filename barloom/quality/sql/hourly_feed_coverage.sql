WITH present AS {{present_hours}}, listings AS (
    SELECT symbol, unnest(generate_series(min(hour), max(hour))) AS hour FROM present
    GROUP BY symbol
), hours AS (
    SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM present
)
SELECT to_timestamp(h.hour * 3600) AS hour_start, count(l.symbol) AS listed,
       count(p.symbol) AS reporting, reporting / nullif(listed, 0) AS coverage
FROM hours h
LEFT JOIN listings l ON l.hour = h.hour
LEFT JOIN present p ON p.hour = l.hour AND p.symbol = l.symbol
GROUP BY h.hour
