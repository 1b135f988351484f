SELECT *, lower(department) AS route FROM {{mask_credit_card}} WHERE route IN ('coffee', 'electronics')
