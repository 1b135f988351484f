-- The trade log with typed fields and a status.
WITH bodies AS (
    SELECT seq, trim(coalesce(payload, ''), E' \t\n\r') AS body,
           CASE WHEN json_valid(body) AND starts_with(body, '{') THEN body END AS doc
    FROM trade_log
), texts AS (
    SELECT *, doc ->> 'shares' AS shares_text, doc ->> 'sharePrice' AS price_text,
           doc ->> 'transactionTimestamp' AS date_text, coalesce(doc ->> 'purchase', 'false') AS flag_text
    FROM bodies
)
SELECT seq,
       doc ->> 'symbol' AS symbol, doc ->> 'sector' AS sector, doc ->> 'industry' AS industry,
       CASE WHEN shares_text IS NULL THEN 0
            WHEN TRY_CAST(shares_text AS DOUBLE) = TRY_CAST(shares_text AS INTEGER)
            THEN TRY_CAST(shares_text AS INTEGER)
       END AS shares,
       CASE WHEN price_text IS NULL THEN 0
            WHEN isfinite(TRY_CAST(price_text AS DOUBLE)) THEN TRY_CAST(price_text AS DOUBLE)
       END AS share_price,
       doc ->> 'customerId' AS customer_id,
       CASE WHEN regexp_matches(date_text, '^\d{4}-.*T.*(Z|[+-][\d:]+)$') THEN TRY_CAST(date_text AS TIMESTAMPTZ)
            ELSE timezone('UTC', try_strptime(replace(date_text, chr(8239), ' '),
                                              ['%b %d, %Y, %I:%M:%S %p', '%b %d, %Y %I:%M:%S %p']))
       END AS traded_at,
       CASE flag_text WHEN 'true' THEN true WHEN 'false' THEN false END AS is_purchase,
       CASE WHEN body IN ('', 'null') THEN 'empty'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN shares IS NULL OR share_price IS NULL OR is_purchase IS NULL
                 OR (date_text IS NOT NULL AND traded_at IS NULL)
            THEN 'bad_value'
            ELSE 'ok'
       END AS status
FROM texts
