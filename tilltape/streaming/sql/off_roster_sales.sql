SELECT seq,
       CASE WHEN store_id IS NULL OR employee_id IS NULL THEN 'missing_id'
            WHEN EXISTS (SELECT 1 FROM store_staff s
                         WHERE lower(s.employee_id) = lower(p.employee_id) AND s.store_id IS NOT NULL)
            THEN 'other_store'
            ELSE 'unknown_employee'
       END AS reason,
       store_id, employee_id, purchase_date, item_purchased
FROM purchases p
WHERE NOT EXISTS (
    SELECT 1 FROM store_staff s WHERE s.store_id = p.store_id AND lower(s.employee_id) = lower(p.employee_id)
)
