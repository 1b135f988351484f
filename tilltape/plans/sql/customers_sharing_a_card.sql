WITH held AS (
    SELECT DISTINCT customer_id, credit_card_number FROM {{valued_purchases}} WHERE wellformed_card
)
SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
FROM held a
JOIN held b ON a.credit_card_number = b.credit_card_number AND a.customer_id <> b.customer_id
