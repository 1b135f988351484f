WITH used AS (
    SELECT * FROM {{valued_purchases}} WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
)
SELECT c.seq AS coffee_seq, e.seq AS electronics_seq,
       CASE WHEN e.seq IS NULL THEN 'coffee_only' WHEN c.seq IS NULL THEN 'electronics_only' ELSE 'pair' END AS kind,
       coalesce(c.customer_id, e.customer_id) AS customer_id,
       concat_ws('|', c.item_purchased, e.item_purchased) AS items,
       coalesce(c.unit_price, 0) + coalesce(e.unit_price, 0) AS total_amount,
       c.purchase_date AS first_purchase_time, e.purchase_date AS second_purchase_time
FROM (SELECT * FROM used WHERE route = 'coffee') c
FULL JOIN (SELECT * FROM used WHERE route = 'electronics') e
  ON c.customer_id = e.customer_id AND abs(epoch_us(c.purchase_date) - epoch_us(e.purchase_date)) <= 20 * 60e6
