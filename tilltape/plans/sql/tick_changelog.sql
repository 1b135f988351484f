WITH changes AS (
    SELECT seq, symbol, lag(price) OVER (PARTITION BY symbol ORDER BY seq) AS old_price, price AS new_price
    FROM ticks
    WHERE symbol IS NOT NULL
)
SELECT seq, symbol,
       CASE WHEN new_price IS NULL THEN 'delete' WHEN old_price IS NULL THEN 'insert' ELSE 'update' END AS change,
       old_price, new_price
FROM changes
