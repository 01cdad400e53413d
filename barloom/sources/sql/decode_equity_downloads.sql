WITH lines AS (
    SELECT *, CASE WHEN grain = '1h' THEN
        try_cast(if(regexp_matches(time[12:], '[Z+-]'), time, time || 'Z') AS TIMESTAMPTZ)
    END AS open_time_utc
    FROM {{download_lines}}
    WHERE is_good AND line_no > 0
)
SELECT download_id, line_no, symbol, grain, fetched_at,
       coalesce(timezone('America/New_York', open_time_utc)::DATE, try_cast(time[:10] AS DATE))
           AS date_local,
       timezone('America/New_York', open_time_utc) AS open_time_local,
       try_cast(prices[1] AS DOUBLE) AS open, try_cast(prices[2] AS DOUBLE) AS high,
       try_cast(prices[3] AS DOUBLE) AS low, try_cast(prices[4] AS DOUBLE) AS close,
       try_cast(volume AS BIGINT) AS volume, open_time_utc
FROM lines
