WITH starts AS (
    SELECT symbol, run_ms, range(resume_ms, run_ms, 3600000000) AS starts
    FROM {{high_water_mark}}, (SELECT epoch_ms(TIMESTAMPTZ '2025-07-30 18:00:00-04') AS run_ms)
), requests AS (
    SELECT symbol, run_ms, generate_subscripts(starts, 1) AS request_no, unnest(starts) AS start_ms
    FROM starts
)
SELECT symbol, request_no, start_ms, least(start_ms + 3600000000, run_ms) AS end_ms FROM requests
