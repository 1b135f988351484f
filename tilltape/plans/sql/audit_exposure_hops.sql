WITH RECURSIVE links AS {{customers_sharing_a_card}},
reach (customer_id, hops, nearest_customer) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM purchases WHERE employee_id = '48971' AND customer_id IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_customer)
    FROM reach
    JOIN links ON one = customer_id
    WHERE other NOT IN (SELECT customer_id FROM recurring.reach)
    GROUP BY other
)
SELECT * FROM reach
