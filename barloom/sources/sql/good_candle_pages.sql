WITH pages AS (
    SELECT *, try_cast(try_cast(payload AS JSON) AS JSON[]) AS items FROM candle_pages
    WHERE json_type(try_cast(payload AS JSON)) = 'ARRAY' AND NOT regexp_matches(payload, ',\s*\]')
), cells AS (
    SELECT * EXCLUDE (items), [json_extract_string(item, '$[*]') FOR item IN items] AS candles
    FROM pages
)
SELECT *
FROM cells
WHERE len(candles) = len([
    c FOR c IN candles
    IF len(c) = 12
       AND len([i FOR i IN [1, 7, 9] IF try_cast(c[i] AS DOUBLE) % 1 = 0]) = 3
       AND len([
           i FOR i IN [2, 3, 4, 5, 6, 8, 10, 11]
               IF c[i] IS NULL OR isfinite(try_cast(c[i] AS DOUBLE))
       ]) = 8
])
