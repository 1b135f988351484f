WITH loads AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' AS was_stored FROM {{valued_purchases}}
)
SELECT member, CAST(sum(points) FILTER (was_stored) AS BIGINT) AS previous_points,
       CAST(sum(points) AS BIGINT) AS total_points, count(*) AS purchase_count, max(seq) AS last_seq,
       CASE WHEN bool_and(was_stored) THEN 'kept' WHEN bool_or(was_stored) THEN 'updated' ELSE 'inserted' END AS action
FROM loads
GROUP BY member
