-- The purchase log with typed fields and masked cards. The status does not yet ask for any field.
WITH bodies AS (
    SELECT seq, trim(coalesce(payload, ''), E' \t\n\r') AS body,
           CASE WHEN json_valid(body) AND starts_with(body, '{') THEN body END AS doc
    FROM purchase_log
), texts AS (
    SELECT *, doc ->> 'quantity' AS quantity_text, doc ->> 'price' AS price_text,
           doc ->> 'purchaseDate' AS date_text, doc ->> 'creditCardNumber' AS card
    FROM bodies
)
SELECT seq,
       doc ->> 'firstName' AS first_name, doc ->> 'lastName' AS last_name, doc ->> 'customerId' AS customer_id,
       CASE WHEN card IS NOT NULL
            THEN coalesce('xxxx-xxxx-xxxx-' || string_split(rtrim(card, '-'), '-')[4], 'xxxx')
       END AS credit_card_number,
       doc ->> 'itemPurchased' AS item_purchased, doc ->> 'department' AS department,
       doc ->> 'employeeId' AS employee_id,
       CASE WHEN quantity_text IS NULL THEN 0
            WHEN TRY_CAST(quantity_text AS DOUBLE) = TRY_CAST(quantity_text AS INTEGER)
            THEN TRY_CAST(quantity_text AS INTEGER)
       END AS quantity,
       CASE WHEN price_text IS NULL THEN 0
            WHEN isfinite(TRY_CAST(price_text AS DOUBLE)) THEN TRY_CAST(price_text AS DOUBLE)
       END AS price,
       CASE WHEN regexp_matches(date_text, '^\d{4}-.*T.*(Z|[+-][\d:]+)$') THEN TRY_CAST(date_text AS TIMESTAMPTZ)
            ELSE timezone('UTC', try_strptime(replace(date_text, chr(8239), ' '),
                                              ['%b %d, %Y, %I:%M:%S %p', '%b %d, %Y %I:%M:%S %p']))
       END AS purchase_date,
       doc ->> 'zipCode' AS zip_code, doc ->> 'storeId' AS store_id,
       CASE WHEN body IN ('', 'null') THEN 'empty'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN quantity IS NULL OR price IS NULL OR (date_text IS NOT NULL AND purchase_date IS NULL)
            THEN 'bad_value'
            ELSE 'ok'
       END AS status
FROM texts
