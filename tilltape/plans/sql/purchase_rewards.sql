SELECT seq, member, amount AS purchase_total, points AS current_points, points AS total_points,
       0 AS days_from_last_purchase
FROM {{valued_purchases}}
