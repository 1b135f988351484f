SELECT sell.seq AS sell_seq, buy.seq AS buy_seq, sell.customer_id, sell.symbol,
       (epoch_us(sell.traded_at) - epoch_us(buy.traded_at)) // 1000000 AS held_seconds,
       least(sell.shares, buy.shares) AS matched_shares, buy.share_price AS buy_price, sell.share_price AS sell_price
FROM trades sell
JOIN trades buy ON buy.customer_id = sell.customer_id AND buy.symbol = sell.symbol
               AND epoch_us(sell.traded_at) - epoch_us(buy.traded_at) BETWEEN 0 AND 20 * 60e6
WHERE buy.is_purchase AND sell.is_purchase IS NOT TRUE AND buy.shares > 0 AND sell.shares > 0
QUALIFY row_number() OVER (PARTITION BY sell.seq ORDER BY buy.traded_at DESC, buy.seq DESC) = 1
