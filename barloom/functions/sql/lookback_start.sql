SELECT download_id, symbol, timezone('America/New_York', fetched_at)::DATE - 729 AS lookback_start
FROM equity_downloads
