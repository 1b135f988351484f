SELECT seq, member, amount AS purchase_total, points AS current_points,
       CAST(sum(points) OVER (PARTITION BY member ORDER BY seq) AS BIGINT) AS total_points
FROM {{valued_purchases}}
