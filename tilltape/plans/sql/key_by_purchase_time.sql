SELECT *, epoch_us(purchase_date) // 1000 AS msg_key FROM {{mask_credit_card}}
