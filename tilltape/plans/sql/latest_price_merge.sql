WITH merged AS (
    SELECT symbol, last(price ORDER BY seq) FILTER (was_stored) AS old_price, last(price ORDER BY seq) AS new_price,
           max(seq) AS last_seq, last(was_stored ORDER BY seq) AS unchanged
    FROM (SELECT *, arrived_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' AS was_stored FROM ticks)
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT symbol,
       CASE WHEN old_price IS NULL THEN 'inserted' WHEN new_price IS NULL THEN 'deleted'
            WHEN unchanged THEN 'kept' ELSE 'updated' END AS action,
       old_price, new_price, last_seq
FROM merged
WHERE old_price IS NOT NULL OR new_price IS NOT NULL
