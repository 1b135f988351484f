SELECT symbol, time_bucket(INTERVAL 15 SECOND, arrived_at) + INTERVAL 15 SECOND AS flush_at, max(seq) AS last_seq,
       last(price ORDER BY seq) AS price, last(price ORDER BY seq) IS NULL AS deleted, count(*) AS absorbed
FROM ticks
WHERE symbol IS NOT NULL
GROUP BY symbol, flush_at
