WITH delays AS (
    SELECT seq, (epoch_us(max(purchase_date) OVER (ORDER BY seq)) - epoch_us(purchase_date)) / 60e6 AS delay
    FROM purchases
    WHERE purchase_date IS NOT NULL
), pair_delays AS (
    SELECT greatest(c.delay, e.delay) AS delay
    FROM {{purchase_pairs_backfill}}
    JOIN delays c ON c.seq = coffee_seq
    JOIN delays e ON e.seq = electronics_seq
)
SELECT grace_minutes,
       (SELECT count(*) FROM delays WHERE delay > grace_minutes) AS late_purchases,
       (SELECT count(*) FROM pair_delays) AS pairs,
       (SELECT count(*) FROM pair_delays WHERE delay > grace_minutes) AS pairs_at_risk
FROM (SELECT unnest([0, 5, 20, 40, 120, 1440]) AS grace_minutes)
