-- The readable records of the quote log: quotes, and deletes with null symbol and price.
WITH bodies AS (
    SELECT feed, seq, msg_key, trim(coalesce(payload, ''), E' \t\n\r') AS body,
           CASE WHEN json_valid(body) AND starts_with(body, '{') THEN body END AS doc
    FROM tick_log
)
SELECT feed, seq, msg_key, doc ->> 'symbol' AS symbol,
       CASE WHEN doc IS NOT NULL THEN TRY_CAST(coalesce(doc ->> 'price', '0') AS DOUBLE) END AS price
FROM bodies
WHERE body IN ('', 'null') OR isfinite(price)
