WITH gaps AS (
    SELECT *, epoch_us(purchase_date) - epoch_us(lag(purchase_date) OVER visits) > 20 * 60e6 AS starts_visit
    FROM {{valued_purchases}}
    WHERE on_time AND customer_id IS NOT NULL AND store_id IS NOT NULL
    WINDOW visits AS (PARTITION BY customer_id, store_id ORDER BY purchase_date, seq)
), numbered AS (
    SELECT *, count(*) FILTER (starts_visit) OVER (PARTITION BY customer_id, store_id ORDER BY purchase_date, seq) AS visit
    FROM gaps
)
SELECT customer_id, store_id, min(purchase_date) AS visit_start, max(purchase_date) AS visit_end,
       count(*) AS purchase_count, sum(amount) AS amount,
       bool_or(route = 'coffee') AND bool_or(route = 'electronics') AS cross_sell
FROM numbered
GROUP BY customer_id, store_id, visit
