SELECT seq, arrived_at, first_name, last_name, customer_id, masked_card AS credit_card_number, item_purchased,
       department, employee_id, quantity, price, purchase_date, zip_code, store_id
FROM {{valued_purchases}}
