WITH sides AS (
    SELECT seq, route AS side, customer_id, item_purchased, purchase_date
    FROM {{valued_purchases}}
    WHERE on_time AND customer_id IS NOT NULL AND route <> 'other'
)
SELECT * FROM sides one
WHERE NOT EXISTS (
    SELECT 1 FROM sides other
    WHERE other.customer_id = one.customer_id AND other.side <> one.side
      AND abs(epoch_us(other.purchase_date) - epoch_us(one.purchase_date)) <= 20 * 60e6
)
