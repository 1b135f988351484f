WITH matched AS (
    SELECT back.*, sale.seq AS sale_seq, sale.quantity AS sale_quantity, sale.price AS sale_price
    FROM (SELECT * FROM purchases WHERE quantity < 0) back
    LEFT JOIN (SELECT * FROM purchases WHERE quantity > 0) sale
      ON sale.customer_id = back.customer_id AND sale.item_purchased = back.item_purchased
     AND sale.purchase_date <= back.purchase_date
    QUALIFY row_number() OVER (PARTITION BY back.seq ORDER BY sale.purchase_date DESC, sale.seq DESC) = 1
)
SELECT seq, sale_seq, customer_id, employee_id,
       CASE WHEN customer_id IS NULL OR item_purchased IS NULL OR purchase_date IS NULL THEN 'untraceable'
            WHEN sale_seq IS NULL THEN 'never_bought'
            WHEN sum(quantity) OVER (PARTITION BY sale_seq ORDER BY purchase_date, seq) + sale_quantity < 0
            THEN 'more_units'
            WHEN isfinite(price) AND isfinite(sale_price) AND price > sale_price THEN 'higher_price'
       END AS finding
FROM matched
