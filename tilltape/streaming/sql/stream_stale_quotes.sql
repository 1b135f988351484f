SELECT seq, symbol, price, arrived_at + INTERVAL 1 HOUR AS stale_from,
       lead(arrived_at) OVER (PARTITION BY symbol ORDER BY seq) AS stale_until
FROM ticks
WHERE symbol IS NOT NULL
QUALIFY price IS NOT NULL AND coalesce(stale_until, max(arrived_at) OVER ()) > stale_from
