SELECT seq, member, lag(seq) OVER timeline AS previous_seq,
       CAST(coalesce((epoch_us(purchase_date) - epoch_us(lag(purchase_date) OVER timeline)) // 86400000000, 0)
            AS INTEGER) AS days_from_last_purchase
FROM {{valued_purchases}}
WHERE purchase_date IS NOT NULL
WINDOW timeline AS (PARTITION BY member ORDER BY purchase_date, seq)
