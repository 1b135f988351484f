WITH used AS (
    SELECT * FROM {{valued_purchases}} WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
), waits AS (
    SELECT c.seq, c.store_id, c.week_start, min(epoch_us(e.purchase_date) - epoch_us(c.purchase_date)) / 1e6 AS wait
    FROM used c
    LEFT JOIN used e ON e.route = 'electronics' AND e.customer_id = c.customer_id
                    AND epoch_us(e.purchase_date) - epoch_us(c.purchase_date) BETWEEN 0 AND 20 * 60e6
    WHERE c.route = 'coffee'
    GROUP BY ALL
)
SELECT store_id, week_start, count(*) AS coffees, count(wait) AS converted, converted / coffees AS conversion,
       avg(wait) AS mean_wait_seconds
FROM waits
GROUP BY store_id, week_start
