WITH lists AS (
    SELECT chart_id, coin, fetched_at, series,
           json_extract(try_cast(payload AS JSON), '$.' || series) AS list
    FROM chart_pages, (VALUES ('prices'), ('market_caps'), ('total_volumes')) AS names(series)
), points AS (
    SELECT *, json_extract(list, '$[*]') AS points FROM lists WHERE json_type(list) = 'ARRAY'
)
SELECT * EXCLUDE (list)
FROM points
WHERE len(points) = len([
    p FOR p IN points
    IF json_array_length(p) = 2
       AND try_cast(json_extract(p, '$[0]')::VARCHAR AS DOUBLE) % 1 = 0
       AND json_type(p, '$[1]') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
])
QUALIFY count(*) OVER (PARTITION BY chart_id) = 3
