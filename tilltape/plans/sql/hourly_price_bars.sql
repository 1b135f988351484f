SELECT symbol, time_bucket(INTERVAL 1 HOUR, traded_at) AS hour_start,
       first(share_price ORDER BY traded_at, seq) AS open_price, max(share_price) AS high_price,
       min(share_price) AS low_price, last(share_price ORDER BY traded_at, seq) AS close_price,
       CAST(sum(shares) AS BIGINT) AS volume, sum(share_price * shares) / volume AS weighted_price,
       count(*) AS trade_count
FROM trades
WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND shares > 0 AND isfinite(share_price) AND share_price > 0
GROUP BY symbol, hour_start
