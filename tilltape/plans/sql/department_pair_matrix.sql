WITH used AS (
    SELECT seq, customer_id, purchase_date, lower(department) AS department,
           count(*) OVER (PARTITION BY lower(department)) AS purchase_count
    FROM purchases
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL AND department IS NOT NULL
)
SELECT one.department, other.department AS other_department, count(DISTINCT one.seq) AS accompanied,
       one.purchase_count, accompanied / one.purchase_count AS rate
FROM used one
JOIN used other ON one.customer_id = other.customer_id AND one.department <> other.department
               AND abs(epoch_us(one.purchase_date) - epoch_us(other.purchase_date)) <= 20 * 60e6
GROUP BY one.department, other.department, one.purchase_count
