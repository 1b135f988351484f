WITH earned AS {{valued_purchases}},
members AS (
    SELECT member, count(DISTINCT customer_id) AS customers, CAST(sum(points) AS BIGINT) AS member_points
    FROM earned
    GROUP BY member
)
SELECT member, customer_id, customers, CAST(sum(points) AS BIGINT) AS own_points, member_points
FROM earned
JOIN members USING (member)
WHERE customers > 1 AND customer_id IS NOT NULL
GROUP BY ALL
