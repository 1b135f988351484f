SELECT min(seq) AS seq, max(seq) AS last_seq, count(*) AS copies, customer_id, purchase_date,
       min(points) * (count(*) - 1) AS excess_points
FROM {{valued_purchases}}
GROUP BY first_name, last_name, customer_id, credit_card_number, item_purchased, department, employee_id,
         quantity, price, purchase_date, zip_code, store_id
