WITH judged AS (
    SELECT *, credit_card_number IS NOT NULL AND department IS NOT NULL
              AND employee_id IS NOT NULL AND purchase_date IS NOT NULL AS routable
    FROM {{valued_purchases}}
)
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start,
       count(*) AS records,
       count(*) FILTER (NOT routable) AS rejected,
       count(*) FILTER (routable AND route = 'coffee') AS coffee,
       count(*) FILTER (routable AND route = 'electronics') AS electronics,
       count(*) FILTER (routable AND route = 'other') AS unrouted,
       count(*) FILTER (routable AND unit_price > 5) AS above_price,
       count(*) FILTER (routable AND employee_id = '48971') AS audited
FROM judged
GROUP BY hour_start
