SELECT * FROM {{mask_credit_card}} WHERE employee_id = '48971'
