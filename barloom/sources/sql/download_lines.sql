-- Every line of every daily or hourly download, and whether its download is good.
WITH named AS (
    SELECT *, c[list_position(header, if(grain = '1d', 'date', 'datetime'))] AS time,
           [c[list_position(header, name)] FOR name IN ['open', 'high', 'low', 'close']] AS prices,
           c[list_position(header, 'volume')] AS volume
    FROM {{download_cells}}
    WHERE grain IN ('1d', '1h')
)
SELECT *, bool_and(coalesce(CASE
    WHEN line_no = 0 THEN time IS NOT NULL AND volume IS NOT NULL AND list_count(prices) = 4
    ELSE len(c) = len(header)
         AND try_cast(time AS TIMESTAMP) IS NOT NULL
         AND try_cast(volume AS DOUBLE) % 1 = 0
         AND len([p FOR p IN prices IF p = '' OR isfinite(try_cast(p AS DOUBLE))]) = 4
END, false)) OVER (PARTITION BY download_id) AS is_good
FROM named
