WITH earned AS (
    SELECT seq, coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS member,
           price * quantity AS purchase_total, TRY_CAST(trunc(purchase_total) AS BIGINT) AS current_points
    FROM {{decoded_purchases}}
    WHERE status = 'ok' AND credit_card_number IS NOT NULL
)
SELECT *, CAST(sum(current_points) OVER (PARTITION BY member ORDER BY seq) AS BIGINT) AS total_points,
       0 AS days_from_last_purchase
FROM earned
