SELECT *
FROM {{decode_equity_downloads}}
WHERE grain = '1h' AND date_local >= '2023-08-01'
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, download_id DESC) = 1
