WITH quotes AS (
    SELECT * FROM ticks QUALIFY seq = max(seq) OVER (PARTITION BY symbol, arrived_at)
)
SELECT t.seq, t.symbol, t.share_price, q.seq AS tick_seq, q.price AS quote_price,
       CASE WHEN isfinite(t.share_price) AND isfinite(q.price) AND q.price > 0
            THEN t.share_price / q.price END AS price_ratio
FROM trades t
ASOF LEFT JOIN quotes q ON t.symbol = q.symbol AND t.traded_at >= q.arrived_at
