WITH RECURSIVE links AS {{customers_sharing_a_card}},
reach (customer_id, relative) AS (
    SELECT customer_id, customer_id FROM purchases WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = relative
)
SELECT customer_id, min(relative) AS household_id, count(*) AS household_size
FROM reach
GROUP BY customer_id
