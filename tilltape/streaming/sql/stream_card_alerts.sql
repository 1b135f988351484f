SELECT seq, lag(seq) OVER uses AS previous_seq, masked_card AS card, customer_id, zip_code,
       lag(zip_code) OVER uses AS previous_zip_code
FROM {{valued_purchases}}
WHERE wellformed_card AND zip_code <> '' AND purchase_date IS NOT NULL
WINDOW uses AS (PARTITION BY credit_card_number ORDER BY seq)
QUALIFY zip_code <> previous_zip_code
    AND abs(epoch_us(purchase_date) - epoch_us(lag(purchase_date) OVER uses)) <= 20 * 60e6
