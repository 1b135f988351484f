SELECT seq, zip_code, item_purchased AS item, purchase_date, amount
FROM {{valued_purchases}}
