SELECT store_id, route, time_bucket(INTERVAL 1 HOUR, purchase_date) AS hour_start, count(*) AS purchase_count,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, sum(amount) AS amount
FROM {{valued_purchases}}
WHERE on_time
GROUP BY ALL
