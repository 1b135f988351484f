-- All pairs. A job that takes the log in several batches may miss those that hold a late record.
WITH valid AS (
    SELECT * FROM {{decoded_purchases}} WHERE status = 'ok' AND credit_card_number IS NOT NULL
)
SELECT c.seq AS coffee_seq, e.seq AS electronics_seq, c.customer_id,
       concat_ws('|', c.item_purchased, e.item_purchased) AS items, c.price + e.price AS total_amount,
       c.purchase_date AS first_purchase_time, e.purchase_date AS second_purchase_time
FROM valid c
JOIN valid e ON c.customer_id = e.customer_id
            AND abs(epoch_us(c.purchase_date) - epoch_us(e.purchase_date)) <= 20 * 60e6
WHERE lower(c.department) = 'coffee' AND lower(e.department) = 'electronics'
