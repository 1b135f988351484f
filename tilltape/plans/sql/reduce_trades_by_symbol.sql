SELECT symbol, CAST(sum(coalesce(shares, 0)) OVER same_symbol AS BIGINT) AS shares,
       count(*) OVER same_symbol AS trade_count, seq AS first_seq,
       sector, industry, share_price, customer_id, traded_at, is_purchase
FROM trades
WHERE symbol IS NOT NULL
WINDOW same_symbol AS (PARTITION BY symbol)
QUALIFY seq = min(seq) OVER same_symbol
