SELECT seq, 'long_tail' AS finding, store_id, employee_id
FROM purchases
WHERE length(string_split(credit_card_number, '-')[4]) > 4
UNION ALL
SELECT seq, 'card_in_item', store_id, employee_id
FROM purchases
WHERE regexp_full_match(translate(credit_card_number, '- ', ''), '[0-9]{13,}')
  AND contains(translate(item_purchased, '- ', ''), translate(credit_card_number, '- ', ''))
