SELECT *, customer_id AS msg_key FROM {{mask_credit_card}}
