WITH judged AS (
    SELECT * REPLACE (
        CASE WHEN status = 'ok' AND (credit_card_number IS NULL OR department IS NULL
                                     OR employee_id IS NULL OR purchase_date IS NULL)
             THEN 'missing_field' ELSE status END AS status)
    FROM {{decoded_purchases}}
)
SELECT seq, status, * EXCLUDE (seq, status) FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT seq, status FROM judged WHERE status <> 'ok'
