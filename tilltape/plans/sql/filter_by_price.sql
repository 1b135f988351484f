SELECT * FROM {{mask_credit_card}} WHERE isfinite(price) AND price > 5
