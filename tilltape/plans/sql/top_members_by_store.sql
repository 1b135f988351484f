WITH earned AS (
    SELECT store_id, member, CAST(sum(points) AS BIGINT) AS store_points,
           CAST(sum(sum(points)) OVER (PARTITION BY member) AS BIGINT) AS total_points
    FROM {{valued_purchases}}
    GROUP BY store_id, member
)
SELECT store_id,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY store_points DESC, member) AS INTEGER) AS place,
       member, store_points, total_points
FROM earned
WHERE store_id IS NOT NULL
QUALIFY place <= 5
