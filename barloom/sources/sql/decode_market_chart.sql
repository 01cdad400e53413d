WITH good AS MATERIALIZED {{good_chart_pages}}, newest AS (
    SELECT last(chart_id ORDER BY fetched_at, chart_id) AS chart_id
    FROM good
    WHERE series = 'prices' AND len(points) > 0
    GROUP BY coin
), points AS (
    SELECT coin, series, generate_subscripts(points, 1) - 1 AS point_index, chart_id,
           unnest(points)::DOUBLE[] AS p
    FROM good
    JOIN newest USING (chart_id)
)
SELECT coin, series, point_index, chart_id, timezone('UTC', epoch_ms(p[1]::BIGINT)) AS point_time,
       timezone('America/New_York', point_time)::DATE AS date_local, p[2] AS point_value
FROM points
