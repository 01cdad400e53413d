WITH RECURSIVE gaps AS MATERIALIZED (
    SELECT symbol, epoch_ms(gap_start) AS from_ms, epoch_ms(gap_end) AS to_ms FROM {{hourly_gaps}}
), requests(symbol, request_no, start_ms) AS (
    SELECT symbol, 1::BIGINT, min(from_ms) FROM gaps GROUP BY symbol
    UNION ALL
    SELECT symbol, request_no + 1, min(greatest(from_ms, start_ms + 3600000000))
    FROM requests
    JOIN gaps USING (symbol)
    WHERE to_ms > start_ms + 3600000000
    GROUP BY symbol, request_no
)
SELECT symbol, request_no, start_ms,
       max(least(to_ms, start_ms + 3600000000)) - 3600000 AS last_missing_ms,
       sum((least(to_ms, start_ms + 3600000000) - greatest(from_ms, start_ms)) // 3600000)::BIGINT
           AS missing_hours
FROM requests
JOIN gaps USING (symbol)
WHERE to_ms > start_ms AND from_ms < start_ms + 3600000000
GROUP BY ALL
