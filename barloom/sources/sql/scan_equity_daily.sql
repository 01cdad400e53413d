SELECT *
FROM {{decode_equity_downloads}}
WHERE grain = '1d' AND date_local >= '2017-01-01'
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, download_id DESC) = 1
