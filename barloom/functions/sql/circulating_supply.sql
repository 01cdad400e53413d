SELECT symbol, date_local,
       sum(least(greatest(block_height - 210000 * epoch, 0), 210000) * 50 / 2 ** epoch) AS supply
FROM {{estimated_block_height}}, range(6) AS epochs(epoch)
GROUP BY ALL
