WITH counted AS (
    SELECT seq, customer_id, symbol, shares, share_price, coalesce(is_purchase, false) AS is_buy,
           sum(shares) OVER (PARTITION BY customer_id, symbol, is_buy ORDER BY traded_at, seq) AS last_share
    FROM trades
    WHERE customer_id IS NOT NULL AND symbol IS NOT NULL AND traded_at IS NOT NULL AND shares > 0
      AND isfinite(share_price)
), closed AS (
    SELECT buy.seq AS buy_seq, sell.seq AS sell_seq, customer_id, symbol, sell.share_price - buy.share_price AS margin,
           least(buy.last_share, sell.last_share)
           - greatest(buy.last_share - buy.shares, sell.last_share - sell.shares) AS matched
    FROM counted buy JOIN counted sell USING (customer_id, symbol)
    WHERE buy.is_buy AND NOT sell.is_buy AND matched > 0
), used AS (
    SELECT seq, sum(matched) AS matched
    FROM (SELECT unnest([buy_seq, sell_seq]) AS seq, matched FROM closed)
    GROUP BY seq
)
SELECT buy_seq, sell_seq, 'closed' AS kind, customer_id, symbol, CAST(matched AS BIGINT) AS shares,
       matched * margin AS gain
FROM closed
UNION ALL
SELECT if(is_buy, seq, NULL), if(is_buy, NULL, seq), if(is_buy, 'long', 'short'), customer_id, symbol,
       CAST(shares - coalesce(matched, 0) AS BIGINT), NULL
FROM counted LEFT JOIN used USING (seq)
WHERE shares > coalesce(matched, 0)
