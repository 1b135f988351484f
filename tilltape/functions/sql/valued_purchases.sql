-- Purchases with the values that the business rules derive from them.
SELECT *,
       coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS member,
       CASE WHEN isfinite(price) THEN price ELSE 0 END AS unit_price,
       unit_price * coalesce(quantity, 0) AS amount,
       TRY_CAST(trunc(amount) AS BIGINT) AS points,
       CASE WHEN lower(department) IN ('coffee', 'electronics') THEN lower(department) ELSE 'other' END AS route,
       CASE WHEN credit_card_number IS NOT NULL
            THEN coalesce('xxxx-xxxx-xxxx-' || string_split(rtrim(credit_card_number, '-'), '-')[4], 'xxxx')
       END AS masked_card,
       regexp_full_match(credit_card_number, '[0-9]{4}(-[0-9]{4}){3}') AS wellformed_card,
       CAST(timezone('UTC', purchase_date) AS DATE) AS purchase_day,
       CAST(date_trunc('week', purchase_day) AS DATE) AS week_start,
       abs(epoch_us(arrived_at) - epoch_us(purchase_date)) <= 40 * 60e6 AS on_time
FROM purchases
